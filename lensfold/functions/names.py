"""Folder, key and file-name rules of the versioned stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_PREFIX = "split_ver_"
SERVING_PREFIX = "version_"
IMAGE_SUFFIX = ".jpg"

# A version number ends the folder name, optionally followed by one slash.
LANDING_VERSION_PATTERN = r"split_ver_([0-9]+)/?$"
SERVING_VERSION_PATTERN = r"version_([0-9]+)/?$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _version(text: Column | str, pattern: str) -> Column:
    t = _c(text)
    # Java's '$' also matches before a final line break; refuse such names.
    digits = F.regexp_extract(t, pattern, 1)
    clean = F.when(~t.contains("\n") & (digits != ""), digits)
    return clean.try_cast("long")


def landing_version(folder: Column | str) -> Column:
    """``split_ver_007/`` -> 7; ``split_ver_2_old/`` -> null."""
    return _version(folder, LANDING_VERSION_PATTERN)


def serving_version(path: Column | str) -> Column:
    """``version_3/`` and ``version_3`` -> 3; ``/version3``, ``Version_2/`` -> null."""
    return _version(path, SERVING_VERSION_PATTERN)


def top_folder(key: Column | str) -> Column:
    """Text before the first '/' plus '/', or null for keys without '/'."""
    k = _c(key)
    return F.when(k.contains("/"), F.concat(F.substring_index(k, "/", 1), F.lit("/")))


def serving_folder_for(landing_folder: Column | str) -> Column:
    """``split_ver_<digits>...`` becomes ``version_<digits>/``; others unchanged."""
    f = _c(landing_folder)
    digits = F.regexp_extract(f, r"split_ver_([0-9]+)", 1)
    return F.when(digits != "", F.concat(F.lit(SERVING_PREFIX), digits, F.lit("/"))).otherwise(f)


def replace_first(text: Column | str, old: Column | str, new: Column | str) -> Column:
    """Replace only the first occurrence of ``old`` (Spark's replace changes all)."""
    t, o, n = _c(text), _c(old), _c(new)
    pos = F.position(o, t)
    return F.when(pos > 0, F.concat(F.substring(t, F.lit(1), pos - 1), n,
                                    F.substr(t, pos + F.length(o)))).otherwise(t)


def strip_trailing_slashes(text: Column | str) -> Column:
    return F.regexp_replace(_c(text), "/+$", "")


def image_number(file_name: Column | str) -> Column:
    """Number of a camera export name: ``good (12).jpg`` -> 12.

    Drop a final ``.jpg``, take the text after the last '(', strip ')' from
    both ends, then spaces and tabs; 1 to 18 ASCII digits give the number.
    """
    name = _c(file_name)
    base = F.when(name.endswith(IMAGE_SUFFIX),
                  F.substring(name, F.lit(1), F.length(name) - len(IMAGE_SUFFIX))).otherwise(name)
    tail = F.substring_index(base, "(", -1)
    tail = F.trim(tail, F.lit(")"))
    tail = F.trim(tail, F.lit(" \t"))
    return F.when(tail.rlike(r"^[0-9]{1,18}\z"), tail.cast("long"))


def normalized_name(class_name: Column | str, number: Column | str) -> Column:
    """``good`` and 1 -> ``good_00000001.jpg``; at least eight digits."""
    n = _c(number)
    return F.when(n.isNotNull(), F.concat(_c(class_name), F.lit("_"),
                                          F.format_string("%08d", n), F.lit(IMAGE_SUFFIX)))
