"""Tests that synthetic binary files are read back byte for byte, regardless of name or size."""

import random
from pathlib import Path
from urllib.parse import unquote

from pagestrata.llm.byte_streams import iter_file_streams, read_raw_lines

NOISE = bytes(random.Random(1).choices(b"\r\n\n\x00\x1f\x8b\xff\xc3ab", k=300_000))
FILES = {
    "noise.warc.gz": NOISE,
    "noise with spaces.warc": NOISE + b"x",
    "noise.bz2": NOISE,
    "NOISE.GZ": NOISE,
    "nameless": NOISE + b"\n",
    "line.gz": b"ends in a line feed\n",
    "blank.warc": b"\n\n",
}


def test_reads_files_without_decompressing_splitting_or_decoding(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    lines_df = read_raw_lines(session, [str(tmp_path)], [".gz", ".warc"])
    file_partitions_df = lines_df.selectExpr("path", "spark_partition_id()").distinct()
    assert file_partitions_df.count() == len(FILES)
    streams = iter_file_streams(lines_df.toArrow().to_batches(max_chunksize=999))
    chunks_by_file = {
        unquote(Path(path).name): list(chunks) for path, chunks in streams
    }
    assert {name: b"".join(chunks) for name, chunks in chunks_by_file.items()} == FILES
    assert (
        max(
            map(
                len,
                chunks_by_file["noise.warc.gz"]
                + chunks_by_file["noise with spaces.warc"],
            )
        )
        < 10_000
    )
