"""Match URLs against allow and block rules using a trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from shopstream.llm.tasks import as_text, with_computed_columns
from shopstream.llm.words import to_unicode_strings
from shopstream.scratch import materialize

Verdict = Literal["allow", "block"]

# Every Python worker holds the trie in memory, at a few hundred bytes per label or segment.
MAX_TRIE_NODES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_JUDGED = pa.schema(
    {
        "host": pa.string(),
        "path": pa.string(),
        "rule": pa.string(),
        "verdict": pa.string(),
    }
)
_ROOT = 0

# Sentinel token between the host and the path. Labels and segments never contain a slash.
_INTO_PATH = "/"


class Rule(NamedTuple):
    """A rule matching URLs on `host` or any subdomain whose path starts with `path`."""

    verdict: Verdict
    host: str
    path: str = ""

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Read a line such as `block example.com/ads/`."""
        verdict, entry = line.strip().split(maxsplit=1)
        host, slash, rest = entry.partition("/")
        return cls(verdict, host, slash + rest)

    @property
    def entry(self) -> str:
        return self.host + self.path

    def __str__(self) -> str:
        return f"{self.verdict} {self.entry}"


@dataclass
class RuleTrie:
    """A trie with integer node IDs. Rules are keyed by the node at their last slash and the partial segment after it."""

    children: dict[tuple[int, str], int] = field(default_factory=dict)
    rules: dict[tuple[int, str], Rule] = field(default_factory=dict)
    tail_lengths: dict[int, set[int]] = field(default_factory=dict)

    def add(self, rule: Rule) -> None:
        """Insert a rule. If an entry is both allowed and blocked, the block rule takes precedence."""
        if (
            rule.verdict not in get_args(Verdict)
            or not rule.host
            or rule != Rule.parse(str(rule))
        ):
            raise ValueError(
                f"a rule must allow or block a host, and any path must start with a slash: {rule}"
            )
        rule = rule._replace(host=rule.host.encode().lower().decode())
        *segments, tail = rule.path.split("/")
        node = _ROOT
        for token in (*reversed(rule.host.split(".")), _INTO_PATH, *segments):
            node = self.children.setdefault((node, token), len(self.children) + 1)
        self.rules[node, tail] = max(
            rule, self.rules.get((node, tail), rule), key=_precedence
        )
        self.tail_lengths.setdefault(node, set()).add(len(tail))

    def match(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule, if any. On ties, prefer block rules, then the longer host."""
        return max(self._fitting(host, path.split("/")), key=_precedence, default=None)

    def _fitting(self, host: str, segments: Sequence[str]) -> Iterator[Rule]:
        for domain_node in self._descend(_ROOT, reversed(host.split("."))):
            for node, segment in zip(
                self._descend(domain_node, (_INTO_PATH, *segments)),
                segments,
                strict=False,
            ):
                for length in self.tail_lengths.get(node, ()):
                    if rule := self.rules.get((node, segment[:length])):
                        yield rule

    def _descend(self, node: int, tokens: Iterable[str]) -> Iterator[int]:
        for token in tokens:
            node = self.children.get((node, token))
            if node is None:
                return
            yield node


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], default: Verdict = "allow"
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule` (or null) and the `verdict`.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lowercased, and the path from there up to
    `?` or `#`. Nothing else is normalised: a port is part of the host, and an empty path does not start with
    `/`. A null URL, or one without `://`, has an empty host and path. The longest matching rule applies, with
    block rules preferred on ties. If none matches, the verdict is `default`. All rows are preserved, including
    duplicates, and existing columns are kept unless they share a name with an output column. URLs are never
    truncated, and empty input gives empty output.

    No shuffle is needed. Rule sets exceeding `MAX_TRIE_NODES` are broadcast as several tries and applied in
    sequence, carrying each page's best match forward.
    """
    previous_match = lit("")
    for index, trie in enumerate(_build_tries(rules)):
        if index:
            pages = materialize(pages)
            previous_match = concat("verdict", lit(" "), "rule")
        pages = _apply_rule_trie(pages, trie, previous_match, default)
    return pages


def _build_tries(rules: Iterable[Rule]) -> Iterator[RuleTrie]:
    trie = RuleTrie()
    for rule in rules:
        if len(trie.children) + len(trie.rules) >= MAX_TRIE_NODES:
            yield trie
            trie = RuleTrie()
        trie.add(rule)
    yield trie


def _apply_rule_trie(
    pages: DataFrame, trie: RuleTrie, previous_match: Column, default: Verdict
) -> DataFrame:
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    def find_best_rule(path: str, host: str, previous_rule: str) -> Rule | None:
        candidates = broadcast_trie.value.match(host, path), (
            Rule.parse(previous_rule) if previous_rule else None
        )
        return max(filter(None, candidates), key=_precedence, default=None)

    def evaluate_rules(
        paths: pa.Array, hosts: pa.Array, previous_rules: pa.Array
    ) -> list:
        best_rules = list(
            map(
                find_best_rule,
                to_unicode_strings(paths),
                to_unicode_strings(hosts),
                to_unicode_strings(previous_rules),
            )
        )
        entries = [rule.entry if rule else None for rule in best_rules]
        return [
            hosts,
            paths,
            entries,
            [rule.verdict if rule else default for rule in best_rules],
        ]

    host = translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_computed_columns(
        pages, evaluate_rules, _JUDGED, _extract_url_part(2), host, previous_match
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract(as_text("url"), _HOST_AND_PATH, group), lit(""))


def _precedence(rule: Rule) -> tuple[int, bool, int]:
    return len(rule.entry), rule.verdict == "block", len(rule.host)
