"""Target names for columns, tables and published folders, as Column expressions.

Column names are normalised so that they are valid, predictable Spark column names:

1. lower-case the name;
2. a name that is a whole integer (outer blanks, an optional sign, ASCII digits, single
   underscores between digit groups) becomes ``C_`` followed by the lower-cased name;
3. otherwise the accented letters below are folded to plain letters. Blanks, punctuation and
   other letters stay, so target names are always quoted.

A caller may pass an ordered list of substring replacements instead of the accent map; they are
applied in order, so one replacement can feed the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name that reads as a whole integer.
INTEGER_NAME = r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$"

# The default accent map: á é í ó ú ä ë ï ö ü ñ become a e i o u a e i o u n.
ACCENTED = "áéíóúäëïöüñ"
PLAIN = "aeiouaeioun"

# Prefix of a column whose name is an integer.
INTEGER_PREFIX = "C_"

# A character that a target table name may not hold (anything but ASCII letters, digits, _).
TABLE_NAME_BAD = r"[^A-Za-z0-9_]"


Replacements = Mapping[str, str] | Iterable[tuple[str, str]]


def _pairs(replacements: Replacements | None) -> list[tuple[str, str]]:
    if not replacements:
        return []
    items = replacements.items() if isinstance(replacements, Mapping) else replacements
    return [(str(a), str(b)) for a, b in items]


def target_name(name: Column | str, replacements: Replacements | None = None) -> Column:
    """The target column name of a source column name."""
    source = F.col(name) if isinstance(name, str) else name
    low = F.lower(source)
    pairs = _pairs(replacements)
    if pairs:
        folded = low
        for old, new in pairs:
            folded = F.replace(folded, F.lit(old), F.lit(new))
    else:
        folded = F.translate(low, ACCENTED, PLAIN)
    return F.when(low.rlike(INTEGER_NAME), F.concat(F.lit(INTEGER_PREFIX), low)).otherwise(folded)


def quoted(name: str) -> str:
    """A Spark SQL identifier for any name: backticks around it, a backtick inside doubled."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: Column | str) -> Column:
    """The same quoting as a Column expression."""
    source = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit("`"), F.replace(source, F.lit("`"), F.lit("``")), F.lit("`"))


def mount_root(mount: str) -> str:
    """The mount without trailing slashes; an empty mount is refused."""
    if mount is None or not str(mount).strip() or not str(mount).rstrip("/"):
        raise ValueError("a mount or target folder is required")
    return str(mount).rstrip("/")


def folder_path(mount: str, schema: str, table: str) -> str:
    """Folder of a published table: ``<mount>/<schema lower>/<table lower>``."""
    return f"{mount_root(mount)}/{schema.lower()}/{table.lower()}"


def folder_path_col(mount: str, schema: Column | str, table: Column | str) -> Column:
    """``folder_path`` as a Column expression."""
    s = F.col(schema) if isinstance(schema, str) else schema
    t = F.col(table) if isinstance(table, str) else table
    return F.concat(F.lit(mount_root(mount) + "/"), F.lower(s), F.lit("/"), F.lower(t))
