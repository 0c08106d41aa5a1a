"""URL filtering with explicit host and path rules, falling back to keyword matching."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_TERM_MATCH_SCHEMA = "strict_terms ARRAY<STRING>, soft_terms ARRAY<STRING>, hits BIGINT, soft_weight DOUBLE"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule that applies ``verdict`` to URLs on the lowercase ``host`` or its subdomains with path prefix ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase blocklist terms. A single ``strict`` term blocks a URL; weighted ``soft`` terms only in combination.

    Blocking requires at least ``min_soft_terms`` distinct soft terms whose weights sum to ``min_soft_weight`` or more.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


# Terms typical of adult, gambling, drug and advertising sites. Terms that are also everyday words have weight 0.5.
DEFAULT_VOCABULARY = UrlVocabulary(
    strict=frozenset(
        "camgirl casino casinos cialis hentai keygen online-poker payday-loan porn porno viagra warez xxx".split()
    ),
    soft={
        **dict.fromkeys(
            "bets betting erotic escort jackpot nude pills roulette spam".split(), 1.5
        ),
        **dict.fromkeys(
            "ads adult bet crack dating loans pharmacy poker replica sex slots track".split(),
            1.0,
        ),
        **dict.fromkeys(
            "bonus cash cheap click farm free girls hot live prize win".split(), 0.5
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Classify each row of ``pages`` as allowed or blocked by its ``url``, in a single pass without a shuffle.

    Adds the following columns, replacing any that already exist:

    - ``host``: the text from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    - ``path``: the text after the host, up to ``?``, ``#`` or the end.
    - ``rule``: host and path of the longest matching rule, or null. Ties prefer the longer host, then block rules.
    - ``terms``: the distinct ``strict_terms`` and ``soft_terms`` in the URL, the total match count ``hits``, and
      the ``soft_weight``. Matching uses one Aho-Corasick pass over the percent-decoded, lowercased URL. Matches
      adjacent to a letter are ignored, so ``sussex`` and ``alphabet`` are not flagged.
    - ``verdict``: ``allow`` or ``block``, from the matching rule if there is one, otherwise from the terms.

    A null URL, or one without ``://``, has an empty host and path. A null or empty URL has no terms and is
    allowed. Rows are classified independently: duplicates get the same verdict and empty input gives empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    terms, rule = F.col("terms"), F.col("rule")
    has_min_terms = F.size(terms["soft_terms"]) >= vocabulary.min_soft_terms
    has_min_weight = terms["soft_weight"] >= vocabulary.min_soft_weight
    term_verdict = F.when(
        (F.size(terms["strict_terms"]) > 0) | (has_min_terms & has_min_weight), BLOCK
    ).otherwise(ALLOW)
    return (
        pages.withColumns(
            {"host": F.translate(host, _CAPITALS, _CAPITALS.lower()), "path": path}
        )
        .withColumns(
            {"rule": _match_longest_rule(rules), "terms": _find_terms(url, vocabulary)}
        )
        .withColumns(
            {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], term_verdict)}
        )
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    no_match = F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )


def _find_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    @F.arrow_udf(_TERM_MATCH_SCHEMA)
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*vocabulary.strict, *vocabulary.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            matches = [
                _match_whole_terms(automaton, raw_url) for raw_url in urls.to_pylist()
            ]
            soft_matches = [sorted(vocabulary.soft.keys() & terms) for terms in matches]
            columns = [
                pa.array(
                    [
                        sorted(vocabulary.strict.intersection(terms))
                        for terms in matches
                    ],
                    pa.list_(pa.string()),
                ),
                pa.array(soft_matches, pa.list_(pa.string())),
                pa.array([len(terms) for terms in matches], pa.int64()),
                pa.array(
                    [
                        sum(vocabulary.soft[term] for term in terms)
                        for terms in soft_matches
                    ],
                    pa.float64(),
                ),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["strict_terms", "soft_terms", "hits", "soft_weight"]
            )

    return find_terms(url)


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    if not len(automaton):
        return []
    text = f" {unquote(url).lower()} "
    return [
        term
        for end_index, term in automaton.iter(text)
        if not (text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha())
    ]
