"""Checksum validation of landed files against the senders' manifest, and duplicate detection.

``files`` has ``handover_id``, ``path`` and ``content``; ``manifest`` has the expected ``sha256``
instead of the content. Contents are hashed where they are read, so only digests are shuffled.
"""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project
from changefold.operators.windows import group_min, add_window_columns

FILE_KEY = ["handover_id", "path"]


def file_digests(files: DataFrame) -> DataFrame:
    """Compute each file's ``actual_sha256`` (lower-case hex) and ``size_bytes``."""
    return project(
        files,
        *FILE_KEY,
        actual_sha256="sha2(content, 256)",
        size_bytes="bigint(length(content))",
    )


def digest_violations(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return files that are MISSING, UNEXPECTED, CHANGED or UNVERIFIED (no expected digest)."""
    expected = project(manifest, *FILE_KEY, expected_sha256="sha256", announced="true")
    return project(
        file_digests(files).join(expected, FILE_KEY, "full"),
        *FILE_KEY,
        """CASE
            WHEN size_bytes IS NULL THEN 'MISSING'
            WHEN announced IS NULL THEN 'UNEXPECTED'
            WHEN expected_sha256 IS NULL THEN 'UNVERIFIED'
            WHEN expected_sha256 <> actual_sha256 THEN 'CHANGED'
        END AS problem""",
        "expected_sha256",
        "actual_sha256",
        "size_bytes",
    ).filter("problem IS NOT NULL")


def _sum_of_digests(digest_col: str) -> str:
    """Return an order-independent SQL aggregate that combines digests without collecting them."""
    chunk_sums = (
        f"sum(CAST(conv(substring({digest_col}, {start}, 16), 16, 10) AS DECIMAL(28,0)))"
        for start in (1, 17, 33, 49)
    )
    return f"concat_ws(':', {', '.join(chunk_sums)})"


def folder_fingerprints(files: DataFrame) -> DataFrame:
    """Fingerprint each folder's paths and contents: ``exact`` and ``normalised`` (CRLF to LF)."""
    # Latin-1 maps bytes to characters one to one, so decoding is lossless for any content.
    lf_content = r"replace(decode(content, 'ISO-8859-1'), '\r\n', '\n')"
    digests = project(
        files,
        "handover_id",
        exact="sha2(concat(sha2(content, 256), path), 256)",
        normalised=f"sha2(concat(sha2({lf_content}, 256), path), 256)",
    )
    digest_sums = {name: _sum_of_digests(name) for name in ("exact", "normalised")}
    return aggregate(digests, ["handover_id"], **digest_sums)


def find_duplicate_folders(fingerprints: DataFrame) -> DataFrame:
    """Return each duplicate folder with the earliest folder it matches, ignoring line endings."""
    with_original = add_window_columns(
        fingerprints,
        keys=["normalised"],
        order=["handover_id"],
        identity=["handover_id"],
        original=group_min("struct(handover_id, exact)"),
    )
    return project(
        with_original.filter("handover_id > original.handover_id"),
        "handover_id",
        original_id="original.handover_id",
        same_bytes="exact = original.exact",
    )
