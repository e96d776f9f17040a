"""Column expressions for log fields: status classes, routes, message patterns and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP statuses for authentication and authorization failures.
DENIED_STATUSES = (401, 403)


def is_non_empty(col_name: str) -> Column:
    """Return whether the column is neither null nor empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def null_if_empty(col_name: str) -> Column:
    """Convert empty strings to null so that distinct counts ignore them."""
    return F.when(F.col(col_name) != "", F.col(col_name))


def is_success() -> Column:
    """Return whether the status is 2xx."""
    return F.col("status").between(200, 299)


def is_client_error() -> Column:
    """Return whether the status is 4xx."""
    return F.col("status").between(400, 499)


def is_server_error() -> Column:
    """Return whether the status is 5xx."""
    return F.col("status").between(500, 599)


def is_denied() -> Column:
    """Return whether the status is 401 (Unauthorized) or 403 (Forbidden)."""
    return F.col("status").isin(*DENIED_STATUSES)


def outcome(level: Column, status: Column) -> Column:
    """Classify a request's outcome from its uppercase log level and status code.

    `server_error` requires both level ERROR and status >= 500. Any other record with level ERROR
    or status >= 400 is a `client_error`. Nulls never indicate a failure or a warning.
    """
    return (
        F.when((level == "ERROR") & (status >= 500), "server_error")
        .when((level == "ERROR") | (status >= 400), "client_error")
        .when(level == "WARN", "latency_warning")
        .otherwise("success")
    )


def url_path(endpoint: Column | str = "endpoint") -> Column:
    """Strip the query string from the endpoint."""
    return F.substring_index(endpoint, "?", 1)


def route(endpoint: Column | str = "endpoint") -> Column:
    """Return the endpoint's path with every numeric segment replaced by `{id}`."""
    return F.regexp_replace(url_path(endpoint), r"(?<![^/])[0-9]+(?![^/])", "{id}")


def mask_digits(text: Column | str) -> Column:
    """Replace each run of digits with `#`."""
    return F.regexp_replace(text, "[0-9]+", "#")


def message_pattern(message: Column | str = "message") -> Column:
    """Return the first line of a message with digits masked and whitespace normalized."""
    first_line = F.substring_index(message, "\n", 1)
    return F.trim(F.regexp_replace(mask_digits(first_line), r"[ \t]+", " "))


def agent_product(user_agent: Column | str = "user_agent") -> Column:
    """Extract `product` from `product/version (system)`, or the whole string if it has no slash."""
    return F.substring_index(user_agent, "/", 1)


def agent_version(user_agent: Column | str = "user_agent") -> Column:
    """Extract `version` from `product/version (system)`, or null if it has no slash."""
    return F.substring_index(F.get(F.split(user_agent, "/", 2), 1), " ", 1)


def is_single_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one JSON object. `from_json` ignores trailing content."""
    json_array = F.concat(F.lit("["), text, F.lit("]"))
    has_outer_braces = text.rlike(r"\A\s*+\{") & F.rtrim(
        text, F.lit(" \t\r\n")
    ).endswith("}")
    return (has_outer_braces & (F.json_array_length(json_array) == 1)).eqNullSafe(True)
