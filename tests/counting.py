"""A helper that counts how many rows of a table a job works out."""

from __future__ import annotations


def counted(rows):
    """``rows``, and an accumulator of how many of them have been worked out so far."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return rows.mapInPandas(passed, rows.schema), seen
