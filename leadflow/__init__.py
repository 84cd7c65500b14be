"""leadflow: lead-generation analytics on Spark DataFrames.

The package turns captured listing pages, public-register responses and
staged lead backups into typed lead tables; classifies, scores and
deduplicates leads; builds outreach queues that respect the do-not-contact
list; and answers the dashboard's search, KPI, report and compliance
queries, in batch and with Structured Streaming.

Layout:

* ``sources``   - typed scans and writes of the stored tables and inputs.
* ``functions`` - reusable Column expressions (text matching, phrase lists,
  extraction patterns, match keys, ranking helpers).
* ``operators`` - DataFrame-to-DataFrame jobs grouped by concern.
* ``plans``     - runnable jobs that read a table folder and return a result.
* ``streaming`` - Structured Streaming versions of the repeating jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
