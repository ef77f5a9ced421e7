"""Fault injection for streaming jobs at every commit boundary."""

from pyspark.errors import StreamingQueryException

from rooftally.sources.files import Folder
from tests.builders import deliver


def run_with_commit_failures(
    spark, job, batches, tmp_path, monkeypatch, deliver=deliver
):
    """Run the streaming job after each input batch lands, failing the second batch before and after each commit."""
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    first_batch, second_batch, third_batch = batches
    job(spark, deliver(landing_dir, **first_batch), output_dir)

    original_commit = Folder.commit_json
    triggered_failpoints = set()

    def fail_once(*failpoint):
        if failpoint not in triggered_failpoints:
            triggered_failpoints.add(failpoint)
            raise RuntimeError("stopped by the test")

    def commit_with_failures(folder, name, value):
        fail_once(folder.path, "before")
        original_commit(folder, name, value)
        fail_once(folder.path, "after")

    deliver(landing_dir, **second_batch)
    with monkeypatch.context() as patcher:
        patcher.setattr(Folder, "commit_json", commit_with_failures)
        while True:
            try:
                job(spark, str(landing_dir), output_dir)
                break
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
    assert len(triggered_failpoints) >= 2
    return job(spark, deliver(landing_dir, **third_batch), output_dir)
