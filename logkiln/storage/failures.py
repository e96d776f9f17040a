"""Classify errors as a missing file, a corrupt file or a storage failure."""

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

JVM_ERRORS = (Py4JJavaError, PySparkException)

# Errors thrown from these packages indicate corrupt data rather than a failure to fetch it.
_DECODERS = ("org.apache.hadoop.io.compress.", "java.util.zip.")


def is_file_not_found(error: Exception) -> bool:
    """Return whether the error was caused by a missing file."""
    return any(
        _exception_class_name(cause) == "FileNotFoundException"
        for cause in _iter_causes(error)
    )


def is_corrupt_file(error: Exception) -> bool:
    """Return whether the error was caused by a decompression or checksum failure."""
    return any(
        _exception_class_name(cause) == "ChecksumException"
        or _throwing_class_name(cause).startswith(_DECODERS)
        for cause in _iter_causes(error)
    )


def get_failed_file(error: Exception) -> str | None:
    """Return the URI of the file that a Spark scan failed to read, or None for other errors."""
    for cause in _iter_causes(error):
        if match := re.match(
            r"\[FAILED_READ_FILE\b.*? file (\S+)\.\s", cause.getMessage() or ""
        ):
            return match[1]
    return None


def describe_root_cause(error: Exception) -> str:
    """Return a one-line description of the error's root cause."""
    messages = [
        str(error),
        *(
            f"{_exception_class_name(cause)}: {cause.getMessage()}"
            for cause in _iter_causes(error)
        ),
    ]
    return messages[-1].partition("\n")[0]


def _iter_causes(error: Exception) -> Iterator:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _exception_class_name(cause) -> str:
    return cause.getClass().getSimpleName()


def _throwing_class_name(cause) -> str:
    frames = cause.getStackTrace()
    return frames[0].getClassName() if len(frames) else ""
