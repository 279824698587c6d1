"""Detect the licence that each file declares or inherits from its parent directories.

Legal passages anywhere in a text are compared with templates by the cosine similarity of their
sparse TF-IDF vectors, in the task that reads the text. Only paths and match results are shuffled,
to join every directory with its ancestors that contain a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orderloom.functions.sql import aliased_columns
from orderloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from orderloom.llm.runtime import apply_text_udf, checkpoint_stage

UNRECOGNISED = "NOASSERTION"

_MAX_TEMPLATE_CHARACTERS = 2**24
_MIN_LEGAL_TERM_RATIO = 0.6
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permission|redistribut|public domain|\bcc(0|.by)\b"
)
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SENTENCE_END = re.compile(r"(?<=[.!?;])\s+")
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((mit-|un)?licen[cs]e|copying)"
    r"(-[a-z0-9]+([-.][0-9]+)*(-clause)?)?(\.(txt|md|rst|lesser|lib|apache|bsd|mit))?$"
)
_MATCH_ARROW_TYPE = pa.struct({"license": pa.string(), "similarity": pa.float64()})


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower().replace("licence", "license"))


def _count_terms(text: str) -> Counter:
    words = _words(text)
    return Counter([*words, *pairwise(words)])


def _extract_numbers(text: str) -> set[str]:
    return {word.removesuffix(".0") for word in _words(text) if word[0].isdigit()}


def _stated_version(license_id: str, template: str) -> str:
    """Return the licence id's version suffix if the template mentions it, else an empty string."""
    return min(
        _extract_numbers(license_id.rpartition("-")[2]) & _extract_numbers(template),
        default="",
    )


class TemplateIndex:
    """Inverted index of the templates' normalised TF-IDF vectors over word unigrams and bigrams.

    Terms used by fewer licences get higher weights, so names and versions distinguish otherwise
    similar notices. Out-of-vocabulary terms are weighted like common ones. A template that
    states a version matches only passages that state it too.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        if (
            not templates
            or sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"Templates must have 1 to {_MAX_TEMPLATE_CHARACTERS} characters"
            )
        self._min_similarity = min_similarity
        self._licenses, texts = zip(*sorted(templates))
        # Skip texts without a licence keyword, but only if every template contains one.
        self._cue = (
            _LICENSE_KEYWORD_PATTERN
            if all(re.search(_LICENSE_KEYWORD_PATTERN, text) for text in texts)
            else ""
        )
        self._versions = np.array(list(map(_stated_version, self._licenses, texts)))
        counts = [_count_terms(text) for text in texts]
        self._sizes = [len(terms) for terms in counts]
        term_license_pairs = {
            (term, license_id)
            for license_id, terms in zip(self._licenses, counts)
            for term in terms
        }
        doc_freqs = Counter(term for term, _ in term_license_pairs)
        n_licenses = len(set(self._licenses))
        self._idf = {
            term: 1 + math.log(n_licenses / freq) for term, freq in doc_freqs.items()
        }
        postings = defaultdict(list)
        for template_id, terms in enumerate(counts):
            for term, weight in self._unit_vector(terms).items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def _unit_vector(self, terms: Counter) -> dict:
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, 2.0)
            for term, n in terms.items()
        }
        norm = math.hypot(*weights.values())
        return {
            term: weight / norm for term, weight in weights.items() if term in self._idf
        }

    def similarities(self, passage: str) -> np.ndarray:
        """Return the passage's cosine similarity to each template, in sorted template order."""
        scores = np.zeros(len(self._licenses))
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            template_ids, template_weights = self._postings[term]
            scores[template_ids] += weight * template_weights
        return scores.round(9)

    @cached_property
    def _nearest(self):
        """Lookup of a passage's nearest template and similarity, cached because notices recur."""

        @lru_cache(maxsize=1024)
        def find_nearest_template(passage: str) -> tuple[int, float]:
            scores = self.similarities(passage) * np.isin(
                self._versions, ["", *_extract_numbers(passage)]
            )
            return int(scores.argmax()), float(scores.max())

        return find_nearest_template

    def _is_legal(self, words: list[str]) -> bool:
        return sum(word in self._idf for word in words) >= _MIN_LEGAL_TERM_RATIO * len(
            words
        )

    def _passages(self, text: str) -> Iterator[str]:
        """Yield candidate passages to match against the templates.

        Candidates are blocks of lines that mostly use the template vocabulary, their paragraphs
        and sentences, the full text if it also qualifies, and keyword lines and their sentences.
        """
        lines = [(line, _words(line)) for line in text.splitlines()]
        for is_legal, group in groupby(
            lines, key=lambda entry: self._is_legal(entry[1])
        ):
            if is_legal:
                block = "\n".join(line if words else "" for line, words in group)
                yield from (block, *block.split("\n\n"), *_SENTENCE_END.split(block))
        if self._is_legal([word for _, words in lines for word in words]):
            yield text
        for line, _ in lines:
            if re.search(self._cue, line):
                yield from (line, *_SENTENCE_END.split(line))

    def identify(self, text: str) -> tuple[str, float] | None:
        """Return the best-matching licence id and its similarity, or None if nothing matches.

        Matches are ranked by cosine similarity times template size. "All rights reserved" often
        precedes a grant, so it is used only as a fallback.
        """
        passages = {
            passage for passage in self._passages(text) if re.search(self._cue, passage)
        }
        matches = []
        for template_id, similarity in map(self._nearest, passages):
            if similarity >= self._min_similarity:
                license_id = self._licenses[template_id]
                score = (
                    (license_id != ALL_RIGHTS_RESERVED)
                    * similarity
                    * self._sizes[template_id]
                )
                matches.append((-score, license_id, -similarity))
        if not matches:
            return None
        _, license_id, similarity = min(matches)
        return license_id, -similarity

    def scan(self, texts: pa.Array) -> pa.Array:
        keyword_mask = pc.match_substring_regex(texts, self._cue).to_pylist()
        matches = (
            self.identify(text.as_py()) if has_keyword else None
            for text, has_keyword in zip(texts, keyword_mask)
        )
        return pa.array(list(matches), _MATCH_ARROW_TYPE)


def _find_nearest_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest licence for each ``directory`` at or below one with a licence file."""
    declared_licenses = files.where("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    combined_license_sql = "array_join(array_sort(collect_set(license)), ' AND ')"
    declared_licenses = declared_licenses.agg(
        *aliased_columns(
            license=f"coalesce(nullif({combined_license_sql}, ''), '{UNRECOGNISED}')",
            similarity="min(similarity)",
            path="coalesce(min(path) FILTER (WHERE license IS NOT NULL), min(path))",
        )
    )
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .selectExpr(
            "directory", "explode(sequence(0, size(split(directory, '/')))) AS depth"
        )
        .selectExpr("*", "substring_index(directory, '/', depth) AS ancestor")
    )
    nearest_license_agg = aliased_columns(
        inherited="max_by(struct(license, similarity, path), depth)"
    )
    return (
        ancestors.join(checkpoint_stage(declared_licenses), "ancestor")
        .groupBy("directory")
        .agg(*nearest_license_agg)
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Detect the ``license`` and its origin for each row of ``doc_id``, ``path`` and ``text``.

    ``origin`` is ``license_file`` for a file named like LICENSE or COPYING, ``notice`` for another
    file that states its licence, ``inherited`` for one that takes it from the nearest directory
    with licence files, and ``none`` otherwise. ``evidence_path`` is the file that matched a
    template, and ``similarity`` is its score. ``templates`` are pairs of licence id and text.

    Multiple licences in one directory are joined by ``AND``. An unmatched licence file yields
    ``NOASSERTION`` and overrides those in parent directories. Paths are ``/``-separated and should
    start with the repository. A null text matches nothing, and a null path inherits nothing. Ties
    go to the id that sorts first. Duplicate rows are preserved, and other columns are ignored.
    """
    index = files.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_similarity)
    )
    license_match = apply_text_udf(
        lambda texts: index.value.scan(texts), "license string, similarity double"
    )
    path_segments_sql = "filter(split(regexp_replace(path, '[^/]*$', ''), '/'), step -> step NOT IN ('', '.'))"
    scanned = checkpoint_stage(
        files.select("doc_id", "path", license_match.alias("finding")).select(
            "doc_id",
            "path",
            "finding.*",
            expr(f"array_join({path_segments_sql}, '/') AS directory"),
            col("path").rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        )
    )
    direct_match_sql = (
        f"struct(coalesce(license, '{UNRECOGNISED}') AS license, similarity, path)"
    )
    return (
        scanned.join(
            checkpoint_stage(_find_nearest_licenses(scanned)), "directory", "left"
        )
        .withColumn(
            "found",
            expr(
                f"IF(is_license_file OR isnotnull(license), {direct_match_sql}, inherited)"
            ),
        )
        .selectExpr(
            "doc_id",
            "path",
            "found.license",
            """CASE WHEN is_license_file THEN 'license_file' WHEN isnotnull(license) THEN 'notice'
                    WHEN isnotnull(inherited) THEN 'inherited' ELSE 'none' END AS origin""",
            "found.similarity",
            "found.path AS evidence_path",
        )
    )
