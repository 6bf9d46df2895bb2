"""Extract URL components without decoding them. Each is empty if the URL is null or has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

from plantlake.functions import ColumnOrName
from plantlake.llm.columns import text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: ColumnOrName) -> Column:
    """Return the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return translate(
        regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: ColumnOrName) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def extract_query(url: ColumnOrName) -> Column:
    """Return the query string, from the ``?`` after the path up to ``#``."""
    return regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 3)
