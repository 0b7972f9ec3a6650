"""The feed registry: (program, name) to a schema and a transform.

A supplied schema or transform wins over the registered one; an unknown name
gets the identity transform, so a new feed can land before its code exists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    schema: str | None
    transform: Transform


_REGISTRY: dict[tuple[str, str], Feed] = {}


def register(program: str, name: str, schema: str | None, transform: Transform) -> None:
    """Register a feed's schema and transform."""
    _REGISTRY[(program, name)] = Feed(schema, transform)


def resolve(program: str, name: str, schema: str | None = None, transform: Transform | None = None) -> Feed:
    """The feed's schema and transform: supplied ones first, then registered, else identity."""
    found = _REGISTRY.get((program, name))
    return Feed(
        schema if schema is not None else (found.schema if found else None),
        transform if transform is not None else (found.transform if found else (lambda df: df)),
    )


def apply_feed(df: DataFrame, program: str, name: str, transform: Transform | None = None) -> DataFrame:
    """Run a feed's transform (the supplied one, else the registered one, else identity)."""
    return df.transform(resolve(program, name, transform=transform).transform)
