"""Parse custom fields, which clients send alongside the six standard ones, into typed columns."""

from dataclasses import dataclass

from pyspark.sql import Column

from footfall.functions import payloads
from footfall.schemas import LAKE

_PARSERS = {
    "string": payloads.as_label,
    "boolean": payloads.as_boolean,
    "int": payloads.as_int,
    "timestamp": payloads.as_time,
    "array<string>": payloads.as_strings,
}


@dataclass(frozen=True)
class AddedField:
    """Maps the value at the key path `path` in a request body to the column `name`.

    Keys are case-sensitive, and the last occurrence of a duplicate key is used. Values that are
    missing or don't match `data_type` become null. String columns also accept numbers, preserving
    their original text.
    """

    name: str
    data_type: str
    path: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.data_type not in _PARSERS:
            raise ValueError(
                f"the type of {self.name} must be one of {', '.join(_PARSERS)}"
            )
        if not self.name.isidentifier() or self.name.lower() in LAKE.names:
            raise ValueError(f"{self.name} can't be the name of an added column")

    @classmethod
    def parse(cls, declaration: str) -> "AddedField":
        """Parse NAME:TYPE or NAME:TYPE=KEY.KEY. The path defaults to the top-level key NAME."""
        column, _, path = declaration.partition("=")
        name, _, data_type = column.partition(":")
        return cls(name, data_type, tuple((path or name).split(".")))

    def value(self) -> Column:
        """Extract the typed value from `payload`, which must include the first key of the path."""
        raw = payloads.raw_value(self.path[0])
        for key in self.path[1:]:
            raw = payloads.raw_member(raw, key)
        return _PARSERS[self.data_type](raw).alias(self.name)
