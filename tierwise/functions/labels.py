"""Column expressions for hierarchical labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.config import LEVELS, MISSING, ROOT_LEVEL
from tierwise.functions.arrays import literal_array
from tierwise.functions.strings import trim


def trim_label(column: str) -> Column:
    """Trim a label, with a fast path for the common case of visible ASCII at both ends."""
    label = F.col(column)
    is_trimmed = label.between("!", "~") & F.substring(label, -1, 1).between("!", "~")
    return F.when(is_trimmed, label).otherwise(trim(label))


def has_root_label() -> Column:
    """Return whether a raw row is usable for training. The null check is separate for pushdown."""
    return F.isnotnull(ROOT_LEVEL) & (trim_label(ROOT_LEVEL) != "")


def normalize_label(column: str) -> Column:
    """Trim a label, replacing null or blank values with the `MISSING` token."""
    return F.coalesce(F.nullif(trim_label(column), F.lit("")), F.lit(MISSING))


def one_hot(label: Column | str, classes: Sequence[str]) -> Column:
    """One-hot encode a label. Labels not in `classes` are encoded as all zeros."""
    return F.transform(
        literal_array(classes, "string"),
        lambda name: F.equal_null(name, label).cast("int"),
    )


def explode_levels(
    build_columns: Callable[[str], dict[str, Column]], levels: Sequence[str] = LEVELS
) -> Column:
    """Explode into one row per level, with `level` and the columns from `build_columns(level)`."""

    def build_struct(level: str) -> Column:
        fields = {"level": F.lit(level), **build_columns(level)}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.inline(F.array(*map(build_struct, levels)))
