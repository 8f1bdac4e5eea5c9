"""URL allowlists and blocklists, stored in a single trie keyed by reversed host labels and then path segments."""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import column
from loadbay.llm.runtime import ship_package, text_or_empty

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PATH_SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

MAX_TRIE_BYTES = 256 << 20
EDGE_OVERHEAD_BYTES = 250


@dataclass(frozen=True, slots=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prioritizes the longest rule, then the longest host, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


class RuleTrie:
    """A trie of URL rules with integer node ids, rooted at 0. A ``None`` edge separates host labels from paths.

    Lookup time depends on URL length, not the number of rules. Because the trie is broadcast to every executor,
    construction raises ``ValueError`` if its estimated size exceeds ``max_bytes``.
    """

    def __init__(self, rules: Iterable[UrlRule], max_bytes: int = MAX_TRIE_BYTES):
        self._edges: dict[tuple[int, str | None], int] = {}
        self._rules: dict[int, UrlRule] = {}
        self._stub_lengths: dict[int, set[int]] = {}
        text_bytes = 0
        for rule in rules:
            self._add(rule)
            text_bytes += 2 * len(rule.name)
            if text_bytes + EDGE_OVERHEAD_BYTES * len(self._edges) > max_bytes:
                raise ValueError(
                    f"the rules need more than {max_bytes} bytes, which is too much to broadcast"
                )

    def best_rule(self, host: str, path: str) -> UrlRule | None:
        matches = (
            self._rules.get(node)
            for path_root in self._hosts(host)
            for node in self._paths(path_root, path)
        )
        return max(
            filter(None, matches), key=lambda rule: rule.precedence, default=None
        )

    def _add(self, rule: UrlRule) -> None:
        node = 0
        for label in (
            *reversed(rule.host.translate(ASCII_LOWERCASE_TABLE).split(".")),
            None,
            *PATH_SEGMENT_PATTERN.findall(rule.path),
        ):
            parent = node
            node = self._edges.setdefault((node, label), len(self._edges) + 1)
        if label and not label.endswith("/"):
            self._stub_lengths.setdefault(parent, set()).add(len(label))
        if node not in self._rules or rule.precedence > self._rules[node].precedence:
            self._rules[node] = rule

    def _hosts(self, host: str) -> Iterator[int]:
        node = 0
        for label in reversed(host.split(".")):
            if not (node := self._edges.get((node, label))):
                return
            if path_root := self._edges.get((node, None)):
                yield path_root

    def _paths(self, node: int, path: str) -> Iterator[int | None]:
        """Yield the nodes for all prefixes of ``path``, including those of rules that end mid-segment."""
        yield node
        for match in PATH_SEGMENT_PATTERN.finditer(path):
            for length in self._stub_lengths.get(node, ()):
                yield self._edges.get((node, match[0][:length]))
            if not (node := self._edges.get((node, match[0]))):
                return
            yield node


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    The result is an empty string if the URL has no ``://``.
    """
    return F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: RuleTrie,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``, without a shuffle.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes URLs that are null or lack
    ``://``, whose host and path are empty. URLs are not normalized: the port is part of the host, and an empty path
    does not match ``/``. Duplicate rows and rows with null ids are evaluated normally.
    URLs are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    ship_package(pages.sparkSession)
    trie = pages.sparkSession.sparkContext.broadcast(rules)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match_rules_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matched_rules = list(
            map(trie.value.best_rule, hosts.to_pylist(), paths.to_pylist())
        )
        names = pa.array(
            [rule.name if rule else None for rule in matched_rules], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matched_rules], pa.string()
        )
        return pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])

    url = text_or_empty(url_column)
    url_parts = pages.select(
        column(id_column).alias("page_id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    return url_parts.withColumn("match", match_rules_udf("host", "path")).select(
        *url_parts.columns, "match.*"
    )
