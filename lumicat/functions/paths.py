"""String functions over absolute, '/'-separated paths.

All comparisons stay byte-exact: nothing here changes case or Unicode form.
"""

from pyspark.sql import Column, functions as F


def basename(path: Column) -> Column:
    """The last path component."""
    return F.substring_index(path, "/", -1)


def strip_trailing_slashes(path: Column) -> Column:
    """``/vol/phone/`` -> ``/vol/phone``."""
    return F.regexp_replace(path, "/+$", "")


def ancestor_dirs(path: Column) -> Column:
    """Every prefix of ``path`` that ends just before one of its '/'.

    A directory ``d`` holds the path exactly when ``path`` starts with
    ``d + '/'``, which is when ``d`` is one of these prefixes. Matching
    directories by an equi-join on this array avoids a theta join.
    """
    parts = F.split(path, "/", -1)
    n = F.size(parts)
    return F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(1), n - 1),
                    lambda i: F.array_join(F.slice(parts, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))


def name_suffix(path: Column) -> Column:
    """The last component's final '.' and what follows it; '' when that '.'
    is absent or starts the component."""
    return F.regexp_extract(basename(path), r"(?s)^.+(\.[^.]*)$", 1)


def with_checksum_tag(path: Column, checksum: Column, width: int) -> Column:
    """``stem + '-' + checksum[:width] + suffix``, used to rename a path that
    another content already holds."""
    sfx = name_suffix(path)
    stem = F.substring(path, F.lit(1), F.length(path) - F.length(sfx))
    return F.concat(stem, F.lit("-"), F.substring(checksum, 1, width), sfx)
