"""Test that Python workers receive texts intact and in order, in size-bounded Arrow batches."""

import pyarrow as pa

from reelyard.llm.tasks import BATCH_BYTES, map_batches, rebatch

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 10_000


def _make_texts(session):
    return session.range(2000, numPartitions=1).selectExpr(
        f"lpad(id, {TEXT_BYTES}, 'x') AS text"
    )


def test_rebatch_preserves_rows_and_limits_batch_size():
    texts = ["x" * (n % 7 * 900) for n in range(200)]
    input_batches = [
        pa.record_batch({"text": texts[start : start + 30]})
        for start in range(0, 200, 30)
    ]
    batches = [batch["text"].to_pylist() for batch in rebatch(input_batches, 20_000)]
    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) < 20_000 for batch in batches)


def test_spark_arrow_batches_respect_byte_limit(spark):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = _make_texts(spark.newSession())
    mapped_df = map_batches(texts_df, lambda batch: [batch["text"]], "text string")
    row_counts = [
        row.rows for row in mapped_df.mapInArrow(count_rows, "rows long").collect()
    ]
    assert sum(row_counts) == 2000
    assert max(row_counts) * TEXT_BYTES <= BATCH_BYTES + TEXT_BYTES


def test_preserves_session_batch_size_override(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1m")
    map_batches(_make_texts(session), lambda batch: [batch["text"]], "text string")
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"
