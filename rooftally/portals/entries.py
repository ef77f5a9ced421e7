"""Validate entries and parse them into listings using a declarative schema for each portal."""

import dataclasses
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from rooftally.functions.json_values import (
    JsonValue,
    get_path,
    is_absent,
    is_null,
    is_unpacked,
)
from rooftally.functions.sql import (
    case_when,
    let,
    comma_separated,
    literal,
    named_struct,
)
from rooftally.portals.pages import PageLayout, fault
from rooftally.schema import LISTING_COLUMNS, LISTING_TYPES

# In priority order: an entry with multiple errors is reported under the first class that applies.
ENTRY_ERROR_CLASSES = ("MissingKey", "NullValue", "BadValue", "ShortPrice")


class EntryCheck(NamedTuple):
    """A validation rule that rejects an entry with an error on ``key`` when the ``fails`` condition is true."""

    error_class: str
    key: str
    fails: str


def field(path: str) -> JsonValue:
    """Reference the entry's value at a dotted path, for use inside ``EntryFormat.read``."""
    return JsonValue(
        "fields" + "".join(f".`{key}`" for key in path.split(".")),
        get_path("entry", f".{path}"),
    )


@dataclasses.dataclass(frozen=True)
class EntryFormat:
    """The schema, validation rules and column mapping for one portal's entries.

    Attributes:
        layout: the layout of the pages that contain the entries.
        required: paths whose keys must be present. The leaf value may be null, but its parents must be objects.
        typed: paths that must also be non-null, mapped to their JSON type checks.
        checks: additional portal-specific validation rules.
        columns: a SQL expression for each listing column that the portal populates.
        optional: paths that are read but may be absent.
        lists: paths that must contain arrays, mapped to the keys to read from their elements.
    """

    layout: PageLayout
    required: Sequence[str]
    typed: Mapping[str, Callable[[JsonValue], str]]
    checks: Sequence[EntryCheck]
    columns: Mapping[str, str]
    optional: Sequence[str] = ()
    lists: Mapping[str, Sequence[str]] = dataclasses.field(default_factory=dict)

    def read(self, expression: str) -> str:
        """Build an entry reader for ``read_pages`` that unpacks only the fields ``expression`` references."""
        field_types = {}
        for path in (*self.required, *self.optional):
            value = field(path)
            if value.unpacked in expression.replace(is_absent(value), ""):
                element_types = dict.fromkeys(self.lists.get(path, ()), "STRING")
                field_types[path] = (
                    f"ARRAY<{_struct_type(element_types)}>"
                    if element_types
                    else "STRING"
                )
            elif value.unpacked in expression:
                # The field is only checked for presence, so it needs no cast.
                field_types[path] = "VARIANT"
        return let(
            "fields", get_path("entry", sql_type=_struct_type(field_types)), expression
        )

    def fault(self) -> str:
        """Build an expression for the entry's first error, with the offending key as its detail; null if valid."""
        checks = sorted(
            self._all_checks(),
            key=lambda check: ENTRY_ERROR_CLASSES.index(check.error_class),
        )
        return case_when(
            (check.fails, fault(check.error_class, literal(check.key)))
            for check in checks
        )

    def outcome(
        self,
        columns: Sequence[str] = LISTING_COLUMNS,
        fallback_columns: Sequence[str] = (),
    ) -> str:
        """Build an entry reader that returns the entry's ``fault`` and the requested ``listing`` columns.

        ``fallback_columns`` are populated only for entries without a property_id, and are null otherwise.
        """
        source_exprs = {"listing_source": literal(self.layout.portal), **self.columns}
        typed_nulls = {name: f"CAST(NULL AS {LISTING_TYPES[name]})" for name in columns}
        column_exprs = {
            name: source_exprs.get(name, typed_nulls[name]) for name in columns
        }
        listing = named_struct(**column_exprs)
        if fallback_columns:
            pruned_listing = named_struct(
                **{
                    name: (typed_nulls if name in fallback_columns else column_exprs)[
                        name
                    ]
                    for name in columns
                }
            )
            listing = f"IF(isnull({source_exprs['property_id']}), {listing}, {pruned_listing})"
        return self.read(named_struct(fault=self.fault(), listing=listing))

    def _all_checks(self) -> Iterator[EntryCheck]:
        path_prefixes = dict.fromkeys(
            prefix
            for path in self.required
            for prefix in accumulate(path.split("."), "{}.{}".format)
        )
        yield EntryCheck("MissingKey", "(the entry is no object)", "fields IS NULL")
        for path in path_prefixes:
            parent = path.rpartition(".")[0]
            parent_is_object = is_unpacked(field(parent)) if parent else "true"
            yield EntryCheck(
                "MissingKey", path, f"{is_absent(field(path))} AND {parent_is_object}"
            )

        container_paths = [
            path
            for path in path_prefixes
            if path not in self.required or path in self.lists
        ]
        for path, has_type in {
            **dict.fromkeys(container_paths, is_unpacked),
            **self.typed,
        }.items():
            yield EntryCheck("NullValue", path, is_null(field(path)))
            yield EntryCheck("BadValue", path, f"NOT {has_type(field(path))}")
        yield from self.checks


def _struct_type(field_types: Mapping[str, str]) -> str:
    """Build the DDL string for a nested struct from a mapping of dotted paths to SQL types."""
    children_by_key = defaultdict(dict)
    for path, sql_type in field_types.items():
        key, _, subpath = path.partition(".")
        children_by_key[key][subpath] = sql_type
    struct_fields = (
        f"`{key}`: {children.get('') or _struct_type(children)}"
        for key, children in children_by_key.items()
    )
    return f"STRUCT<{comma_separated(struct_fields)}>"
