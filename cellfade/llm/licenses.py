"""Licence detection using the Dice coefficient of word bigrams between passages and templates, entirely in the JVM.

For sets of sizes a and b, the coefficient is at most 2 min(a, b) / (a + b), so a passage is only compared with
templates whose size lets them reach the threshold. The same bound is also applied to the number of known bigrams in the
passage (those that occur in any template), which prunes all templates at once for ordinary prose.

Known bigrams also locate candidates within a passage that has no match as a whole: spans where they occur close
together are compared separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.functions import sql
from cellfade.llm.columns import let, text_of, expand_struct
from cellfade.llm.license_templates import TEMPLATES

# Cap the total template size because the templates are embedded in the query plan.
MAX_TEMPLATE_CHARS = 4_000_000

_SEPARATOR_OR_URL_PATTERN = r"[^\p{L}\p{N}]+(?:https?://\S*[^\p{L}\p{N}]*)?"

# Scores are negated so that an ascending sort puts the best match first.
_MATCHES_TYPE = "array<struct<minus_dice: double, minus_shared: int, license: string>>"

# Floating-point tolerance for the size bounds, which must never exclude a template that reaches the threshold.
_EPSILON = 1e-9

# Maximum gap between known bigrams in a span, per pass. The first pass tolerates two consecutive changed words; the
# second tolerates none, which separates adjacent notices.
_MAX_GAPS = (4, 1)


def scan_licenses(
    docs: DataFrame,
    *,
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match each document's lines, paragraphs and full text against the (licence, notice text) ``templates``.

    Matching ignores case, punctuation, whitespace, URLs and the "licence"/"license" spelling. A passage is assigned the
    licence of its best template if the score reaches ``threshold``. Otherwise its spans of licence text are compared,
    which finds a notice within a long line or a multi-paragraph licence within a long text. A span is scored as at
    least as long as the template, so a bare prefix like "This work is licensed under the" does not match.

    Adds ``licenses``, an array of each detected licence with its best ``dice``, sorted best first, plus the top match's
    ``license`` and ``dice``. Ties are broken by longer match, then by licence name.

    Texts with no match, including null and empty ones, get empty ``licenses``, a null ``license`` and a ``dice`` of 0.
    Rows are processed independently, without a shuffle. Empty input yields empty output. Existing columns are preserved
    unless they share a name with an output column.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if sum(len(notice) for _, notice in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_CHARS} characters; scan with a part at a time"
        )
    prepared = _prepare_templates(docs.sparkSession, templates)

    def match_passage(passage: Column) -> Column:
        return let(bigrams(passage), _Matcher(prepared, threshold).in_passage)

    matches = (
        F.flatten(F.transform(_split_passages(text_of(text)), match_passage))
        if prepared
        else F.array().cast(_MATCHES_TYPE)
    )
    return expand_struct(docs, let(_best_per_license(matches), _summarize_licenses))


def bigrams(text: Column) -> Column:
    """Return the word bigram hashes of the normalised text, in order."""

    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)), lambda word, i: F.xxhash64(words[i], word)
        )

    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return let(
        F.array_remove(
            F.split(F.concat(F.lit(" "), normalized), _SEPARATOR_OR_URL_PATTERN), ""
        ),
        hash_bigrams,
    )


def _split_passages(text: Column) -> Column:
    """Return the distinct lines, paragraphs and full text. A line with no words, such as ``#``, ends a paragraph."""
    paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*\n")
    return F.array_distinct(F.concat(F.split(text, "\n"), paragraphs, F.array(text)))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, list[int]]]:
    """Return (licence, distinct bigram hashes) for each template, skipping templates with no bigrams."""
    notices = F.expr(sql.texts(notice for _, notice in templates))
    bigram_sets = (
        spark.range(1)
        .select(F.transform(notices, lambda notice: F.array_distinct(bigrams(notice))))
        .first()[0]
    )
    return [
        (name, hashes) for (name, _), hashes in zip(templates, bigram_sets) if hashes
    ]


@dataclass(frozen=True)
class _Matcher:
    """Builds expressions that match bigrams against templates. ``positions`` index the known bigrams in a passage."""

    templates: list[tuple[str, list[int]]]
    threshold: float

    def in_passage(self, hashes: Column) -> Column:
        """Return the best match for a passage's bigram hashes, falling back to the matches of its spans."""
        known_bigrams = sorted(
            {
                bigram
                for _, template_hashes in self.templates
                for bigram in template_hashes
            }
        )

        def find_matches(positions: Column) -> Column:
            matches = _fallback_if_empty(
                self._best(hashes, positions, is_stretch=False),
                self._in_stretches(hashes, positions, _MAX_GAPS),
            )
            return F.when(F.size(positions) > 0, matches).otherwise(F.array())

        nullable_positions = F.transform(
            hashes,
            lambda bigram, position: F.when(bigram.isin(known_bigrams), position),
        )
        return let(
            F.filter(nullable_positions, lambda position: position.isNotNull()),
            find_matches,
        )

    def _in_stretches(
        self, hashes: Column, positions: Column, max_gaps: Sequence[int]
    ) -> Column:
        """Return the best match for each span. Unmatched spans are split again using the next of ``max_gaps``."""
        min_bigrams = (
            self.threshold
            * min(len(template_hashes) for _, template_hashes in self.templates)
            - _EPSILON
        )

        def match_span(span: Column) -> Column:
            span_hashes = F.slice(
                hashes, span[0] + 1, F.element_at(span, -1) - span[0] + 1
            )
            best = self._best(span_hashes, span, is_stretch=True)
            return (
                _fallback_if_empty(best, self._in_stretches(hashes, span, max_gaps[1:]))
                if max_gaps[1:]
                else best
            )

        return F.flatten(
            F.transform(
                F.filter(
                    _split_on_gaps(positions, max_gaps[0]),
                    lambda span: F.size(span) >= min_bigrams,
                ),
                match_span,
            )
        )

    def _best(self, hashes: Column, positions: Column, is_stretch: bool) -> Column:
        """Return a one-element array with the best template match, or an empty array if none reaches the threshold."""
        structs = (
            f"struct({sql.text(name)} AS license, {_long_array_sql(template_hashes)} AS bigrams)"
            for name, template_hashes in self.templates
        )
        template_array = F.expr(f"array({', '.join(structs)})")

        def find_best_match(distinct_hashes: Column) -> Column:
            def dice_denominator(template_size: Column) -> Column:
                return (
                    F.greatest(F.size(distinct_hashes), template_size)
                    if is_stretch
                    else F.size(distinct_hashes)
                ) + template_size

            def can_match(template_size: Column) -> Column:
                max_shared = F.least(
                    F.size(positions), F.size(distinct_hashes), template_size
                )
                return 2 * max_shared + _EPSILON >= self.threshold * dice_denominator(
                    template_size
                )

            def score_template(template: Column) -> Column:
                n_shared = F.size(F.array_intersect(distinct_hashes, template.bigrams))
                return F.struct(
                    -2 * n_shared / dice_denominator(F.size(template.bigrams)),
                    -n_shared,
                    template.license,
                )

            scored = F.transform(
                F.filter(
                    template_array, lambda template: can_match(F.size(template.bigrams))
                ),
                score_template,
            ).cast(_MATCHES_TYPE)
            ranked = F.sort_array(
                F.filter(scored, lambda match: -match.minus_dice >= self.threshold)
            )
            return F.when(
                can_match(F.least(F.size(positions), F.size(distinct_hashes))),
                F.slice(ranked, 1, 1),
            ).otherwise(F.array())

        return let(F.array_distinct(hashes), find_best_match)


def _split_on_gaps(positions: Column, max_gap: int) -> Column:
    """Split ascending positions into spans wherever consecutive values differ by more than ``max_gap``."""

    def is_boundary(i: Column) -> Column:
        return F.coalesce(
            F.get(positions, i) - F.get(positions, i - 1) > max_gap, F.lit(True)
        )

    def split_at(offsets: Column) -> Column:
        return F.transform(
            F.slice(offsets, 2, F.size(offsets)),
            lambda end, i: F.slice(positions, offsets[i] + 1, end - offsets[i]),
        )

    return let(F.filter(F.sequence(F.lit(0), F.size(positions)), is_boundary), split_at)


def _fallback_if_empty(matches: Column, fallback: Column) -> Column:
    """Return ``matches`` if non-empty, otherwise ``fallback``, which is evaluated lazily."""
    return let(
        matches, lambda result: F.when(F.size(result) > 0, result).otherwise(fallback)
    )


def _best_per_license(matches: Column) -> Column:
    def deduplicate(ranked: Column) -> Column:
        best = F.filter(
            ranked,
            lambda match, i: F.array_position(ranked.license, match.license) == i + 1,
        )
        return F.transform(
            best,
            lambda match: F.struct(
                match.license.alias("license"), (-match.minus_dice).alias("dice")
            ),
        )

    return let(F.sort_array(matches), deduplicate)


def _summarize_licenses(licenses: Column) -> Column:
    best = F.get(licenses, 0)
    dice = F.coalesce(best.dice, F.lit(0.0))
    return F.struct(
        best.license.alias("license"), dice.alias("dice"), licenses.alias("licenses")
    )


def _long_array_sql(values: list[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
