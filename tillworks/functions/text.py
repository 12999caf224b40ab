"""Unicode-aware word tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
)

from tillworks.functions.columns import ColumnOrName

# Matches a run of letters, combining marks and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct lowercase words in the text, or an empty array for null."""
    lowered = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit(_WORD_PATTERN), 0))
