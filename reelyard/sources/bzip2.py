"""Write bzip2 text files, compressing them inside the tasks with the C library.

Spark's built-in codec is written in Java and always sorts 900 kB blocks, which is slow on
repetitive text. 100 kB blocks compress and decompress faster, and the output is barely larger.
"""

import bz2
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reelyard.sources import files

# Block size, in units of 100 kB.
_COMPRESSION_LEVEL = 1


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write a string column to a new directory, in order, as one `.bz2` file per partition.

    The compressed bytes go through Spark's text writer, so this works on any file system and is
    safe under task retries. The writer appends a separator to each row, so the bytes are split at
    NUL bytes, which it restores as separators. Each file ends with an empty bzip2 stream, whose
    last byte is NUL.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = bz2.BZ2Compressor(_COMPRESSION_LEVEL)
        remainder = b""
        for batch in batches:
            compressed = b"".join(
                compressor.compress(line.as_py() + b"\n") for line in batch["line"]
            )
            chunk, separator, remainder = (remainder + compressed).rpartition(b"\0")
            if separator:
                yield pa.record_batch({"packed": [chunk]})
        final_chunk = (
            remainder + compressor.flush() + bz2.compress(b"", _COMPRESSION_LEVEL)
        )
        yield pa.record_batch({"packed": [final_chunk.removesuffix(b"\0")]})

    compressed_df = (
        lines_df.toDF("line")
        .selectExpr("binary(line) AS line")
        .mapInArrow(compress_partition, "packed binary")
    )
    compressed_df.selectExpr("string(packed)").write.text(
        output_dir, compression="none", lineSep="\0"
    )
    files.add_part_file_suffix(lines_df.sparkSession, output_dir, ".bz2")
