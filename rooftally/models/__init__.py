"""Models trained on the archive, using Spark MLlib or frequency tables.

Supervised models hold out the most recent listings, so the reported metrics measure out-of-time
performance. Each writes ``model``, ``predictions`` and ``report.json`` to a folder named after the job.
"""
