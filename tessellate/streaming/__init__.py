"""Structured Streaming jobs for the live station feed and landing exports.

Patterns used throughout:

* **Idempotent micro-batch output** - ``foreachBatch`` writes each batch's result
  under its batch id, so a batch replayed after a failure overwrites its own
  output instead of adding to it (exactly-once with the source checkpoint).
* **Mergeable sums instead of unbounded state** - where every row must count
  however late it arrives, each batch aggregates its own rows and adds the sums
  into the next version of the result table; no streaming state store has to
  keep every key forever.
* **Versioned serving tables** - a serving table is a sequence of immutable
  versions; readers always read the newest committed one, writers never
  overwrite a version a reader may be using.
"""
