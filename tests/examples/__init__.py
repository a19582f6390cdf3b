"""Minimal inputs for the built-in queries, each with a hand-computed expected result."""

from typing import NamedTuple


class Example(NamedTuple):
    query: str
    tables: dict[str, list[tuple]]
    expected: list[tuple]


def example(query: str, expected: list[tuple], **tables: list[tuple]) -> Example:
    return Example(query, tables, expected)
