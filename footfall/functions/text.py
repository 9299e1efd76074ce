"""String expression helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, regexp_replace, trim, when


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )


def normal_term(text: Column) -> Column:
    """Lowercase and trim the text and collapse repeated spaces. Accents are preserved."""
    return lower(regexp_replace(trim(text), " {2,}", " "))
