"""Model versions of the form ``vMAJOR.MINOR``, which compare as numbers: v2.10 follows v2.9."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, regexp_extract

VERSION_PATTERN = r"v([0-9]+)[.]([0-9]+)"
INITIAL_VERSION = "v1.0"


class Version(NamedTuple):
    major: int
    minor: int

    @classmethod
    def parse(cls, text: str) -> "Version":
        match = re.fullmatch(VERSION_PATTERN, text)
        if match is None:
            raise ValueError(
                f"{text!r} is not a version of the form vMAJOR.MINOR, such as v1.0."
            )
        return cls(int(match[1]), int(match[2]))

    def __str__(self) -> str:
        return f"v{self.major}.{self.minor}"


def next_major_version(version: str) -> str:
    """Return the next major version, used when the algorithm, input schema or target changes."""
    return str(Version(Version.parse(version).major + 1, 0))


def next_minor_version(version: str, taken: Iterable[str] = ()) -> str:
    """Return the next minor version, used when the data or settings change.

    Increments the highest MINOR among ``version`` and the ``taken`` versions with the same MAJOR.
    """
    major = Version.parse(version).major
    existing_versions = map(Version.parse, (version, *taken))
    return str(
        Version(major, max(v.minor for v in existing_versions if v.major == major) + 1)
    )


def format_version(major_col: str, minor_col: str) -> Column:
    return concat(lit("v"), major_col, lit("."), minor_col)


def version_sort_key(version: str) -> Column:
    """Return a sort key that orders versions numerically by MAJOR, then MINOR."""
    parts = (regexp_extract(version, VERSION_PATTERN, group) for group in (1, 2))
    return array(*(part.try_cast("bigint") for part in parts))
