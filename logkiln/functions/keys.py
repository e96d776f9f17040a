"""Helpers for object storage keys, URIs and run IDs.

An `object_key` has the form `<bucket>/<key>` and is never URL-encoded.
Prefixed with `s3://`, it is the `source_file` of a curated row and the `input_path` of a run.
"""

import hashlib
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_SCHEME = "s3://"
# Hadoop filesystem schemes that Spark's readers use for the same storage.
HADOOP_OBJECT_SCHEMES = ("s3a://", "s3n://")

# Key prefix and file extensions that identify raw log files within a bucket.
LOG_PREFIX = "raw/"
LOG_SUFFIXES = (".json", ".gz")

RUN_ID_LENGTH = 12

_HEX_BYTE = "[0-9A-Fa-f]{2}"
_SURROGATE_LEAD = "[Ee][Dd](?=%[ABab][0-9A-Fa-f])"


def decode_key(encoded_key: Column) -> Column:
    """URL-decode a key from a notification exactly once.

    A `%` that does not start a valid escape is preserved, and invalid UTF-8 bytes become U+FFFD.
    The lead byte of an encoded surrogate is first replaced with 0xFF, so that each byte decodes
    to its own U+FFFD as Unicode recommends.
    """
    percent_escaped = F.regexp_replace(encoded_key, f"%(?!{_HEX_BYTE})", "%25")
    sanitized = F.regexp_replace(percent_escaped, f"%{_SURROGATE_LEAD}", "%FF")
    is_malformed = encoded_key.rlike(f"%(?:(?!{_HEX_BYTE})|{_SURROGATE_LEAD})")
    return F.url_decode(F.when(is_malformed, sanitized).otherwise(encoded_key))


def is_log_key(
    key: Column, prefix: str = LOG_PREFIX, suffixes: Sequence[str] = LOG_SUFFIXES
) -> Column:
    """Return whether a bucket-relative key refers to a log file (case-sensitive)."""
    return key.startswith(prefix) & reduce(
        or_, (key.endswith(suffix) for suffix in suffixes)
    )


def strip_bucket(object_key: Column) -> Column:
    """Return the part of an object key after the first slash, or an empty string if it has none."""
    return F.substr(object_key, F.length(F.substring_index(object_key, "/", 1)) + 2)


def object_uri(object_key: Column | str) -> Column:
    """Build the `s3://` URI for an object key."""
    return F.concat(F.lit(OBJECT_SCHEME), object_key)


def object_key_from_uri(uri: Column) -> Column:
    """Extract the object key from an `s3://` URI, or return null for any other URI."""
    return F.when(
        uri.startswith(OBJECT_SCHEME), F.substr(uri, F.lit(len(OBJECT_SCHEME) + 1))
    )


def run_id(object_key: Column | str, start_time: Column) -> Column:
    """Derive a short run ID from the file's object key and the run's start time."""
    digest = F.md5(F.concat_ws("/", object_key, F.unix_seconds(start_time)))
    return F.left(digest, F.lit(RUN_ID_LENGTH))


def derive_pass_id(folder: str) -> str:
    """Derive a short pass ID from its folder path, so the ID is stable when the pass is resumed."""
    return hashlib.sha256(folder.encode()).hexdigest()[:RUN_ID_LENGTH]


def source_uri(file_path: Column, mirror_root: str | None = None) -> Column:
    """Return a file's `source_name` from the URL-encoded URI that Spark reports for it."""
    # Avoid regular expressions because this is evaluated for every input line.
    decoded_uri = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return source_name(
        F.when(file_path.contains("%"), decoded_uri).otherwise(file_path), mirror_root
    )


def source_name(decoded_uri: Column, mirror_root: str | None = None) -> Column:
    """Normalize a decoded file URI to its canonical form.

    `mirror_root` is the full URI of a folder with one subfolder per bucket, such as a mount or
    a replica. Files under it are mapped to the URIs of the objects they mirror.
    """
    roots = list(HADOOP_OBJECT_SCHEMES)
    if mirror_root is not None:
        root = mirror_root.rstrip("/") + "/"
        # A URI without a host can be written as either `scheme:/path` or `scheme:///path`.
        roots += sorted({root, re.sub(r"^([^:]+):/(?!/)", r"\1:///", root)})
    canonical_uri = decoded_uri
    for root in roots:
        s3_uri = object_uri(F.substr(decoded_uri, F.lit(len(root) + 1)))
        canonical_uri = F.when(decoded_uri.startswith(root), s3_uri).otherwise(
            canonical_uri
        )
    return canonical_uri
