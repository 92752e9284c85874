"""Judges page addresses by host rules and by a weighted vocabulary of terms.

A rule names a host and the start of a path, for instance ``example.net/en/``; it
holds for the host and its subdomains, and the longest rule that holds decides.
Every other address is searched for terms in one pass of an Aho-Corasick
automaton. A term counts only as a whole word, with no letter or digit on either
side. One strict term rejects an address, and so do several different soft terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that reject an address by themselves.
STRICT_TERMS = ("casino", "cheap-pills", "escorts", "hentai", "jackpot", "porn", "porno", "sex", "spam", "viagra", "warez", "xxx")
#: Terms that are harmless alone.
SOFT_TERMS = (
    "adult", "bet", "bonus", "buy", "cam", "cheap", "coupon", "crack", "dating", "deals", "download", "farm", "free",
    "gambling", "hot", "keygen", "loan", "lottery", "nude", "pharmacy", "pills", "poker", "prize", "replica", "torrent", "win",
)

PARTS = re.compile(r".*?://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class UrlPolicy:
    """Rules as {host/path: "allow" or "block"} and the vocabulary.

    ``soft_hits`` different soft terms reject an address.
    """

    rules: dict[str, str] = field(default_factory=dict)
    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_hits: int = 2


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty for null or where ``://`` is missing."""
    found = PARTS.match(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


class UrlJudge:
    def __init__(self, policy: UrlPolicy):
        self._rules: dict[str, list[tuple[str, str]]] = {}
        for rule in sorted(policy.rules, key=len, reverse=True):
            host, slash, path = rule.partition("/")
            self._rules.setdefault(host.translate(LOWER), []).append((slash + path, rule))
        self._policy = policy
        self._terms = ahocorasick.Automaton()
        for strict, terms in ((False, policy.soft), (True, policy.strict)):
            for term in terms:
                self._terms.add_word(term.lower(), (term.lower(), strict))
        self._terms.make_automaton()

    def rule(self, host: str, path: str) -> str | None:
        """The longest rule for this host or a domain above it whose path starts this path."""
        best, domain = None, host
        while domain:
            fits = next((rule for start, rule in self._rules.get(domain, ()) if path.startswith(start)), None)
            if fits and (best is None or len(fits) > len(best)):
                best = fits
            domain = domain.partition(".")[2]
        return best

    def terms(self, url: str) -> tuple[set[str], set[str]]:
        """Strict and soft terms that stand in the address as whole words."""
        text, found = url.lower(), (set(), set())
        if len(self._terms):
            for end, (term, strict) in self._terms.iter(text):
                start = end - len(term) + 1
                if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                    found[not strict].add(term)
        return found

    def judge(self, url: str | None) -> dict:
        host, path = split_url(url)
        rule = self.rule(host, path)
        strict, soft = self.terms(url or "")
        rejected = bool(strict) or len(soft) >= self._policy.soft_hits
        verdict = self._policy.rules[rule] if rule else "block" if rejected else "allow"
        return {"host": host, "path": path, "rule": rule, "verdict": verdict, "strict_terms": sorted(strict), "soft_terms": sorted(soft)}


JUDGEMENT = "host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>"
ARROW_JUDGEMENT = pa.struct(
    [(name, pa.string()) for name in ("host", "path", "rule", "verdict")]
    + [(name, pa.list_(pa.string())) for name in ("strict_terms", "soft_terms")]
)


def judge_urls(pages: DataFrame, policy: UrlPolicy, url: str = "url", judged: str = "judged") -> DataFrame:
    """Adds a struct with host, path, rule, verdict and the terms found in each address.

    A null or empty address has an empty host and path, fits no rule and holds no
    term, so it is allowed. Rows are judged one by one, repeated ones alike. A
    column that has the struct's name already is replaced.
    """

    @F.arrow_udf(JUDGEMENT)
    def judgement(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = UrlJudge(policy).judge
        for urls in batches:
            yield pa.array([judge(x) for x in urls.to_pylist()], ARROW_JUDGEMENT)

    return pages.withColumn(judged, judgement(F.col(url)))
