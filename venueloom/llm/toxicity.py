"""Score documents by their abusive clauses, and learn additional insults from labelled data."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.llm import batches, examples, toxic_grammar, words
from venueloom.llm.toxic_grammar import ATTACK_ROLES, CLAUSE_END_ROLES, Role
from venueloom.llm.transducers import Transducer
from venueloom.session import materialize_with_stats, passing_steps

MAX_TERMS = 20_000
# Stems of these lengths are learned in addition to whole words, and written as `stem*`.
STEM_LENGTHS = range(4, 8)
# Minimum log-likelihood ratio of a term's toxic rate against the base rate.
MIN_EVIDENCE = 6.0
# Maximum terms selected per toxic document, and their maximum error rate relative to its best term.
TOP_TERMS_PER_DOC = 3
SMOOTHING_RATIO = 4

_WORD_BYTES = words.LETTER_MASK | words.make_byte_mask("0123456789'")
_PUNCTUATION = '.!?,;:"\n'
# Typographic punctuation patterns and their ASCII replacements.
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’]": "'",
    "[–—…]": ",",
    "[\u00a0¡¿]": " ",
}


def _tokenize(texts: pa.Array) -> words.TokenizedTexts:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    tokenized = words.split(texts, _WORD_BYTES, _PUNCTUATION)
    return replace(tokenized, vocabulary=pc.utf8_trim(tokenized.vocabulary, "'"))


def _iter_term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then their stems of each length (null where a word is too short)."""
    vocabulary, lengths = vocabulary.cast(pa.string()), pc.utf8_length(vocabulary)
    yield vocabulary
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _look_up(terms: pa.Array, mapping: Mapping[str, float]) -> np.ndarray:
    """Return the mapped value for each term, defaulting to 0."""
    indices = pc.index_in(terms, pa.array(list(mapping), terms.type)).fill_null(
        len(mapping)
    )
    return np.array([*mapping.values(), 0])[indices.to_numpy()]


def _lookup_best_match(
    vocabulary: pa.Array, mapping: Mapping[str, float]
) -> np.ndarray:
    return np.max(
        [_look_up(terms, mapping) for terms in _iter_term_forms(vocabulary)], axis=0
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores text with the clause grammar, using learned `insults` and built-in ones of weight 1.

    A document whose clause weights sum to `toxic_weight` scores 0.5.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    toxic_weight: float = 1.0

    @cached_property
    def _grammar(self) -> Transducer:
        return toxic_grammar.build_clause_grammar()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), `weight` and `n_clauses`, replacing columns of those names.

        `weight` is the sum over the `n_clauses` abusive clauses in the whole text, so surrounding
        clean text does not lower it. Null or empty text scores 0. Duplicate rows are preserved.
        """
        ddl = "score double, weight double, n_clauses long"
        return batches.with_computed_columns(
            docs, batches.valid_utf8_text(), self.score_texts, ddl
        )

    def score_texts(self, texts: pa.Array) -> batches.Columns:
        """Compute the output columns of `score` for a batch of texts."""
        tokenized = _tokenize(texts)
        role_by_word = {
            word: role
            for role, text in toxic_grammar.ROLE_LEXICON.items()
            for word in text.split()
        }
        roles = _look_up(tokenized.vocabulary, role_by_word)
        weights = np.where(
            roles == Role.PLAIN,
            _lookup_best_match(tokenized.vocabulary, self.insults),
            1.0,
        )
        roles[(roles == Role.PLAIN) & (weights > 0)] = Role.INSULT
        roles = roles.astype(np.uint8)[tokenized.codes]

        # The grammar state resets on each line, so lines without an attack can be skipped.
        line_breaks = np.flatnonzero(
            tokenized.codes == tokenized.vocabulary.index("\n").as_py()
        )
        line_offsets = np.sort(np.concatenate([tokenized.bounds, line_breaks]))
        attack_positions = np.flatnonzero(
            (roles == Role.INSULT) | (roles == Role.VIOLENCE)
        )
        end_indices = np.unique(line_offsets.searchsorted(attack_positions, "right"))
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts), np.int64)
        for start, end in zip(line_offsets[end_indices - 1], line_offsets[end_indices]):
            clause_weights = self._weigh_clauses(
                roles[start:end], weights[tokenized.codes[start:end]]
            )
            text_index = tokenized.bounds.searchsorted(start, "right") - 1
            totals[text_index] += sum(clause_weights)
            counts[text_index] += len(clause_weights)
        scores = totals / (totals + self.toxic_weight)
        return {"score": scores, "weight": totals, "n_clauses": counts}

    def _weigh_clauses(self, roles: np.ndarray, weights: np.ndarray) -> list[float]:
        """Return the weights of the abusive clauses in a line."""
        arcs = self._grammar.arcs
        state = 0
        attack_weight = 0.0
        clause_weights = []
        for position, role in enumerate([*roles.tolist(), Role.STOP]):
            state, output, factor = arcs[state][role]
            if output in ATTACK_ROLES:
                attack_weight += factor * weights[position]
            elif attack_weight and output in CLAUSE_END_ROLES:
                clause_weights.append(factor * attack_weight)
                attack_weight = 0.0
        return [weight for weight in clause_weights if weight > 0]


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the documents that score below 0.5, with their original columns."""
    scored = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return scored.filter(F.col("score") < 0.5).select("row.*")


@passing_steps()
def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = examples.MAX_EXAMPLES
) -> ToxicityModel:
    """Learn insults and the toxic weight from at most `max_examples` ids of (`doc_id`, `toxic`).

    A term is a candidate if the toxic rate of its documents is significantly above the base rate.
    Only candidates that rank among the top few in some toxic document are kept, which filters out
    words that merely co-occur with insults. Texts are deduplicated; null and conflicting labels are
    ignored. Unless both classes are present, the model uses only the built-in lexicon.
    """
    texts = docs.select("doc_id", batches.valid_utf8_text().alias("text"))
    sample = examples.sample_labelled_rows(
        texts, examples.get_consistent_labels(labels, "toxic"), max_examples
    )
    sample = materialize_with_stats(sample.select("text", "label").distinct())
    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel()
    model = ToxicityModel(
        _select_top_terms(
            sample.filter("label = 1"), _find_candidate_terms(sample, base_rate)
        )
    )
    return replace(model, toxic_weight=_tune_threshold(model.score(sample)))


def _find_candidate_terms(sample: DataFrame, base_rate: float) -> dict[str, float]:
    """Return the terms that predict toxicity, each with a lower confidence bound on its toxic rate."""
    ddl = "term string, documents long, toxic long"
    term_counts = batches.limit_arrow_batch_size(sample).mapInArrow(_count_terms, ddl)
    total, toxic = F.sum("documents"), F.sum("toxic")
    clean = total - toxic
    log_likelihood_ratio = toxic * F.log(toxic / total / base_rate) + F.coalesce(
        clean * F.log(clean / total / (1 - base_rate)), F.lit(0)
    )
    smoothed_rate = (toxic + 1) / (total + 2)
    lower_bound = smoothed_rate - F.sqrt(smoothed_rate * (1 - smoothed_rate) / total)
    terms = term_counts.groupBy("term").agg(
        log_likelihood_ratio.alias("evidence"), lower_bound.alias("weight")
    )
    significant_terms = terms.filter(
        (F.col("evidence") >= MIN_EVIDENCE) & (F.col("weight") > (1 + base_rate) / 2)
    )
    top_terms = significant_terms.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS)
    return {row.term: row.weight for row in top_terms.collect()}


def _count_terms(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_text_batches(stream):
        tokenized = _tokenize(batch["text"])
        is_toxic = batch["label"].to_numpy() == 1
        text_indices, codes = words.distinct_pairs(tokenized.owners(), tokenized.codes)
        for form in _iter_term_forms(tokenized.vocabulary):
            terms = form.dictionary_encode(null_encoding="encode")
            term_text_indices, term_codes = words.distinct_pairs(
                text_indices, terms.indices.to_numpy()[codes]
            )
            counts = {
                "term": terms.dictionary,
                "documents": np.bincount(term_codes),
                "toxic": np.bincount(
                    term_codes[is_toxic[term_text_indices]],
                    minlength=len(terms.dictionary),
                ),
            }
            yield pa.record_batch(counts).drop_null()


def _select_top_terms(
    toxic_docs: DataFrame, candidates: Mapping[str, float]
) -> dict[str, float]:
    """Return the candidates that are among the highest-weighted terms of any toxic document."""
    built_in = toxic_grammar.ROLE_LEXICON[Role.INSULT].split()
    ranked_terms = [None, *sorted(candidates, key=candidates.get), *built_in]
    rank_by_term = {term: rank for rank, term in enumerate(ranked_terms) if rank}
    error_rates = np.array(
        [
            0 if term in built_in else 1 - candidates.get(term, 0)
            for term in ranked_terms
        ]
    )

    def select_top_ranks(ranks: np.ndarray) -> np.ndarray:
        top = np.unique(ranks[ranks > 0])[-TOP_TERMS_PER_DOC:]
        return top[
            error_rates[top] <= SMOOTHING_RATIO * error_rates[top].min(initial=1)
        ]

    def rank_terms(texts: pa.Array) -> batches.Columns:
        tokenized = _tokenize(texts)
        ranks_per_text = np.split(
            _lookup_best_match(tokenized.vocabulary, rank_by_term)[tokenized.codes],
            tokenized.bounds[1:-1],
        )
        return {"ranks": list(map(select_top_ranks, ranks_per_text))}

    top_ranks_df = batches.with_computed_columns(
        toxic_docs, F.col("text"), rank_terms, "ranks array<long>"
    )
    terms = {
        ranked_terms[rank]
        for (rank,) in top_ranks_df.select(F.explode("ranks")).distinct().collect()
    }
    return {term: candidates[term] for term in sorted(terms.difference(built_in))}


def _tune_threshold(scored: DataFrame) -> float:
    """Return the threshold (0.5 to 8, step 0.1) with the fewest errors, breaking ties towards 1."""
    bucket = F.least(F.floor(F.col("weight") * 10), F.lit(80)).alias("tenths")
    counts = scored.groupBy(bucket, "label").count().collect()

    def count_errors(threshold: int) -> int:
        return sum(
            count for bucket, label, count in counts if (bucket >= threshold) != label
        )

    return (
        min(
            range(5, 81),
            key=lambda threshold: (count_errors(threshold), abs(threshold - 10)),
        )
        / 10
    )
