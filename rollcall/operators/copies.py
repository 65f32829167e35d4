"""Detect exact duplicate files without reading a whole file in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.lookups import semi_join, lookup
from rollcall.session import materialize

type LineHash = Callable[[Column, Column], Column]


def _sha256_line_hash(line_no: Column, text: Column) -> Column:
    return F.xxhash64(F.sha2(F.concat_ws(":", line_no, text), 256))


def find_duplicate_files(
    lines: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    hashes: Sequence[LineHash] = (F.xxhash64, _sha256_line_hash),
) -> DataFrame:
    """Return one row per duplicate file within ``scope``, with ``original_file_id`` and ``line_count``.

    The original is the first of the identical files by ``order``, then by id. Files are grouped by an
    order-independent fingerprint (the XOR of their numbered lines' hashes), and each candidate is then
    compared with its original line by line. On a collision, the next hash function is tried.
    """
    for line_hash in hashes:
        candidates = materialize(
            _find_duplicate_candidates(lines, scope, order, line_hash)
        )
        if _find_differing_lines(lines, candidates).isEmpty():
            return candidates
    raise RuntimeError("Different files have the same fingerprint under every hash.")


def _find_duplicate_candidates(
    lines: DataFrame, scope: Sequence[str], order: Sequence[str], line_hash: LineHash
) -> DataFrame:
    fingerprint = F.bit_xor(line_hash(F.col("line_no"), F.col("line_text")))
    files = lines.groupBy("file_id", *scope, *order).agg(
        F.count("*").alias("line_count"), fingerprint.alias("_print")
    )
    content_key = [*scope, "line_count", "_print"]
    originals = files.groupBy(*content_key).agg(
        F.min(F.struct(*order, "file_id"))["file_id"].alias("original_file_id")
    )
    is_duplicate = ~F.col("file_id").eqNullSafe(F.col("original_file_id"))
    return lookup(files, originals, content_key, "inner", is_duplicate).drop("_print")


def _find_differing_lines(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    join_keys = ["original_file_id", "line_no", "line_text"]
    candidate_lines = lookup(
        lines, candidates.select("file_id", "original_file_id"), ["file_id"], "inner"
    )
    original_lines = semi_join(
        lines.withColumnRenamed("file_id", "original_file_id"),
        candidates,
        ["original_file_id"],
    )
    return (
        candidate_lines.select(*join_keys)
        .distinct()
        .join(original_lines, join_keys, "anti")
    )
