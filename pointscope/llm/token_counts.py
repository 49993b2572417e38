"""Count the tokens of each document in flat token files that have no index.

Files are split into blocks that are scanned independently for the end-of-document id, so one huge
file parallelizes as well as many small ones. A prefix scan over two values per block then gives
the number of documents that ended before each block and the start offset of the current document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointscope.arguments import validate_count
from pointscope.plans.frames import aggregate
from pointscope.plans.lineage import materialize
from pointscope.sources.files import task_file_system

BLOCKS_PER_TASK = 4


def _list_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one ``file, file_tokens, first`` row per block, using only file metadata."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_blocks, truncated_file = aggregate(
        files,
        [],
        n_blocks=f"sum(ceil(length / {id_bytes * block_tokens}))",
        torn=f"min(path) FILTER (WHERE length % {id_bytes} != 0)",
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} does not hold a whole number of {id_bytes}-byte ids"
        )
    files = files.selectExpr("path AS file", f"length DIV {id_bytes} AS file_tokens")
    blocks = files.filter("file_tokens > 0").selectExpr(
        "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS first"
    )
    return blocks.repartition((n_blocks or 0) // BLOCKS_PER_TASK + 1, "file", "first")


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return ``file, doc_index, start, n_tokens, terminated`` for each document under a path or glob.

    The files must contain only token ids of the NumPy type ``dtype``. ``doc_index`` and ``start``
    are the document index and token offset within the file, and ``n_tokens`` excludes the
    ``separator``. Two consecutive separators delimit a document of 0 tokens. Any ids after a file's
    last separator form a document with ``terminated`` set to false. Documents may span any number
    of blocks but never span files. An empty file has no documents, and a file truncated in the
    middle of an id raises ``ValueError``.
    """
    validate_count("block_tokens", block_tokens, 1)
    dtype = np.dtype(dtype)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"the separator {separator} is not a value of {dtype}")

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["first"]
            stop = min(block["first"] + block_tokens, block["file_tokens"])
            fs, file_path = task_file_system(block["file"])
            with fs.open_input_file(file_path) as file:
                content = file.read_at(
                    dtype.itemsize * (stop - start), dtype.itemsize * start
                )
            token_ids = np.frombuffer(content, dtype, stop - start)
            doc_ends = start + np.flatnonzero(token_ids == separator)
            if stop == block["file_tokens"] and token_ids[-1] != separator:
                doc_ends = np.append(doc_ends, stop)
            next_doc_start = int(doc_ends[-1]) + 1 if len(doc_ends) else 0
            summary = block | {
                "n_ends": len(doc_ends),
                "after": next_doc_start,
                "ends": doc_ends,
            }
            yield pa.record_batch({name: [value] for name, value in summary.items()})

    blocks = _list_blocks(spark, str(path), dtype.itemsize, block_tokens)
    schema = f"{blocks.schema.toDDL()}, n_ends BIGINT, after BIGINT, ends ARRAY<BIGINT>"
    scanned = materialize(
        blocks.mapInArrow(scan_blocks, schema.replace(" NOT NULL", ""))
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_clause = f"OVER (PARTITION BY file ORDER BY first {window_frame})"
    block_offsets = scanned.selectExpr(
        "file",
        "first",
        f"coalesce(sum(n_ends) {over_clause}, 0) AS docs_before",
        f"coalesce(max(after) {over_clause}, 0) AS open_since",
    )
    doc_spans = scanned.join(block_offsets, ["file", "first"]).selectExpr(
        "file",
        "file_tokens",
        "docs_before",
        "inline(transform(ends, (end, i) -> "
        "struct(i, if(i = 0, open_since, ends[i - 1] + 1) AS start, end)))",
    )
    return doc_spans.selectExpr(
        "file",
        "docs_before + i AS doc_index",
        "start",
        "end - start AS n_tokens",
        "end < file_tokens AS terminated",
    )
