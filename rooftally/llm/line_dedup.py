"""Deduplication of repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is a run of at most ``min_lines`` lines that meets the removal threshold. The line with the minimum hash
in each window is a *fingerprint*, so two copies of a qualifying run are guaranteed to share one.
Fingerprints are joined to earlier occurrences, and each match is extended line by line in both directions. A match
only needs to extend as far as a window does, because the next fingerprint covers the lines beyond that.

Only built-in Spark SQL functions are used. Lines are compared by hash, and each text is shuffled once, for removal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.sql import comma_separated, named_struct
from rooftally.llm.tables import WORD_CHARACTER, document_key, merge_struct_fields
from rooftally.operators.joins import null_safe_join
from rooftally.sources.scratch import stage


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove runs of lines from ``text`` that occur earlier and have at least ``min_lines`` or ``min_words``.

    "Earlier" means in a document with a smaller ``doc_id``, or starting on a previous line of the same document.
    Lines are split on line feeds and trimmed before comparison. Blank lines are ignored when matching, and are
    removed only between removed lines. ``removed_runs`` lists the removed line ranges (zero-based, end-exclusive),
    and ``n_removed_lines`` counts the removed lines.

    No rows are dropped. Null and empty texts are unchanged, a fully duplicated text becomes empty, and the cost per
    text is linear in its line count. Null IDs sort last, and ties on ID are broken by text hash. Rows with the same
    ID and text are treated as one document and get the same result. Other columns pass through unless an output
    column has the same name. Empty input gives empty output.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run must have at least one line and one word")
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    fingerprints = stage(
        compute_fingerprints(keyed_docs.select("doc", "row.text"), min_lines, min_words)
    )
    duplicate_runs = (
        _extend_matches(_join_earlier_positions(fingerprints))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    )
    return _delete_line_runs(
        null_safe_join(keyed_docs, duplicate_runs, ["doc"], "left")
    )


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``document_key`` (as ``doc``) and original ``text`` of each document that had lines removed.

    The original is looked up by ID in ``originals``, and must contain all of the document's lines. Null IDs, and IDs
    with multiple distinct texts on either side, are skipped. Only changed texts are shuffled.
    """

    def get_unique_text_hash(df: DataFrame, alias: str) -> DataFrame:
        grouped = df.select("doc_id", F.xxhash64("text").alias("hash")).groupBy(
            "doc_id"
        )
        return grouped.agg(
            F.expr(f"IF(min(hash) = max(hash), min(hash), NULL) AS {alias}")
        )

    def filter_changed(df: DataFrame) -> DataFrame:
        return (
            df.select("doc_id", "text")
            .join(changed_ids, "doc_id", "left_semi")
            .dropDuplicates(["doc_id"])
        )

    text_hashes = get_unique_text_hash(docs, "cut").join(
        get_unique_text_hash(originals, "uncut"), "doc_id"
    )
    changed_ids = stage(text_hashes.filter("cut != uncut").select("doc_id"))
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    changed_docs = filter_changed(docs).select(
        "doc_id", document_key().alias("doc"), line_hashes.alias("lines")
    )
    joined = changed_docs.join(filter_changed(originals), "doc_id")
    return joined.filter(F.size(F.array_except("lines", line_hashes)) == 0).select(
        "doc", "text"
    )


def compute_fingerprints(texts: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row for each line of (``doc``, ``text``) that has the minimum hash in a window.

    ``at`` is the index among non-blank lines. ``before`` and ``after`` hold the hashes of neighbouring lines,
    nearest first. ``windows`` lists the ``back`` and ``ahead`` extents of each window that selected the line.
    """
    lines = F.filter(
        F.transform(F.split("text", "\n"), _trim_line), lambda line: line != ""
    )
    line_features = F.transform(
        lines,
        lambda line: F.struct(
            F.xxhash64(line).alias("hash"),
            F.regexp_count(line, F.lit(f"{WORD_CHARACTER}+")).alias("n_words"),
        ),
    )
    context_size = min_lines - 1
    context_expr = f"""inline(transform(lines, (line, at) -> struct(
        at AS at,
        line AS line,
        reverse(slice(lines, at + 1 - least(at, {context_size}), least(at, {context_size}))) AS before,
        slice(lines, at + 2, {context_size}) AS after)))"""
    with_context = _let(texts, ["doc"], lines=line_features).selectExpr(
        "doc", context_expr
    )

    # Count the lines on each side over which this hash remains the minimum. Ties go to the earliest line.
    n_before = _count_leading_true("transform(before.hash, h -> h > line.hash)")
    n_after = _count_leading_true("transform(after.hash, h -> h >= line.hash)")
    window_bounds = comma_separated(
        named_struct(back=back, ahead=ahead)
        for back in range(min_lines)
        for ahead in range(min_lines - back)
    )
    n_words = "aggregate(slice(before, 1, w.back) || slice(after, 1, w.ahead), line.n_words, (n, l) -> n + l.n_words)"
    windows = f"""filter(array({window_bounds}),
        w -> w.back <= up AND w.ahead <= down AND (w.back + w.ahead = {context_size} OR {n_words} >= {min_words}))"""
    with_windows = _let(
        _let(with_context, with_context.columns, up=n_before, down=n_after),
        with_context.columns,
        windows=windows,
    )
    return with_windows.filter("size(windows) > 0").selectExpr(
        "doc",
        "at",
        "line.hash",
        "before.hash AS before",
        "after.hash AS after",
        "windows",
    )


def _join_earlier_positions(fingerprints: DataFrame) -> DataFrame:
    """Join each fingerprint to its candidate ``earlier`` occurrences.

    A hash that occurs twice has one candidate pair. To avoid an all-pairs join, more frequent hashes are grouped by
    their surrounding window and paired only with the first occurrence in each group. No repeated window is missed.
    """
    repeated_hashes = (
        fingerprints.groupBy("hash")
        .agg(F.count("*").alias("n_positions"))
        .filter("n_positions > 1")
    )
    join_keys = """IF(n_positions = 2, array(hash),
        transform(windows, w -> xxhash64(hash, w.back, slice(before, 1, w.back), slice(after, 1, w.ahead))))"""
    positions = stage(
        null_safe_join(fingerprints, repeated_hashes, ["hash"]).selectExpr(
            *fingerprints.columns, f"explode({join_keys}) AS kind"
        )
    )
    first_positions = positions.groupBy("kind").agg(
        F.min(F.struct("doc", "at", "before", "after")).alias("earlier")
    )
    return null_safe_join(positions, first_positions, ["kind"]).filter(
        "earlier.doc != doc OR earlier.at != at"
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match in both directions, and return its ``first`` and ``last`` line if it covers a full window."""
    n_before, n_after = (
        _count_leading_true(f"zip_with({side}, earlier.{side}, (a, b) -> a <=> b)")
        for side in ("before", "after")
    )
    extended = matches.selectExpr(
        "doc", "at", "windows", f"{n_before} AS up", f"{n_after} AS down"
    )
    full_window_matches = extended.filter(
        "exists(windows, w -> w.back <= up AND w.ahead <= down)"
    )
    return full_window_matches.selectExpr(
        "doc", "at - up AS first", "at + down AS last"
    )


def _delete_line_runs(docs: DataFrame) -> DataFrame:
    """Remove ``runs`` from the text of each ``row``. Runs may overlap and are indexed by non-blank line."""
    removed_indices = "sort_array(array_distinct(flatten(transform(runs, run -> sequence(run.first, run.last)))))"
    with_lines = _let(
        docs,
        ["row"],
        covered=removed_indices,
        lines=F.when(F.isnotnull("runs"), F.split("row.text", "\n")),
    )
    with_bounds = _let(
        with_lines,
        ["row", "lines"],
        numbers=F.array_compact(
            F.transform("lines", lambda line, idx: F.when(_trim_line(line) != "", idx))
        ),
        firsts="filter(covered, (at, i) -> NOT get(covered, i - 1) <=> at - 1)",
        lasts="filter(covered, (at, i) -> NOT get(covered, i + 1) <=> at + 1)",
    )
    merged_ranges = "zip_with(firsts, lasts, (a, b) -> struct(numbers[a] AS start, numbers[b] + 1 AS end))"
    retained_slices = """zip_with(array_prepend(gone.end, 0), array_append(gone.start, size(lines)),
        (start, stop) -> slice(lines, start + 1, stop - start))"""
    result_struct = f"""struct(
        IF(size(gone) = 0, row.text, array_join(flatten({retained_slices}), '\\n')) AS text,
        aggregate(gone, 0L, (total, run) -> total + run.end - run.start) AS n_removed_lines,
        gone AS removed_runs) AS added"""
    return merge_struct_fields(
        _let(
            with_bounds, ["row", "lines"], gone=f"coalesce({merged_ranges}, array())"
        ).selectExpr("row", result_struct)
    )


def _count_leading_true(flags: str) -> str:
    """Return a SQL expression that counts the true elements before the first false in a boolean array."""
    return f"int(array_position(array_append({flags}, false), false)) - 1"


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _let(
    df: DataFrame, passthrough_cols: list[str], **exprs: str | Column
) -> DataFrame:
    """Select ``passthrough_cols`` and add ``exprs`` as columns that are evaluated once per row.

    The optimiser would inline a plain column into any lambda that references it, re-evaluating it for every element.
    """
    fields = [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in exprs.items()
    ]
    return df.select(*passthrough_cols, F.inline(F.array(F.struct(*fields))))
