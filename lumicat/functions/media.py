"""Which listed paths count as media, judged by their file-name suffix."""

from pyspark.sql import Column, functions as F

# The 21 supported media extensions, compared lower-cased.
MEDIA_EXTENSIONS = (
    "jpg", "jpeg", "png", "gif", "tiff", "tif", "bmp", "webp",
    "cr2", "nef", "arw", "dng",
    "mov", "mp4", "avi", "mkv", "wmv", "flv", "m4v", "3gp", "webm",
)

# The suffix is what follows the last '.' of the last path component, unless
# that '.' starts the component (so '/a/.jpg' has none).
SUFFIX_PATTERN = r"[^/]\.([^./]+)$"


def suffix(path: Column) -> Column:
    """Lower-cased suffix of ``path``; '' when the name has none."""
    return F.lower(F.regexp_extract(path, SUFFIX_PATTERN, 1))


def is_media(path: Column) -> Column:
    """True when the suffix is one of the supported media extensions."""
    return suffix(path).isin(*MEDIA_EXTENSIONS)


# The same media test in DuckDB SQL, for statements that check the operators.
MEDIA_SUFFIX_SQL = r"lower(regexp_extract(path, '[^/]\.([^./]+)$', 1))"
MEDIA_FILTER_SQL = (MEDIA_SUFFIX_SQL + " IN ("
                    + ", ".join(f"'{e}'" for e in MEDIA_EXTENSIONS) + ")")
