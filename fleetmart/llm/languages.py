"""Language identification by cross-parsing each text against a sample of each language.

Parsing one text into its longest matches (phrases) in another estimates their cross entropy. See Ziv and
Merhav, "A measure of relative entropy between individual sequences" (1993). A suffix automaton per language
finds those matches in one step per byte.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns, over_clause, text
from fleetmart.llm.batches import split_into_segments
from fleetmart.llm.corpus import TEXT, WHOLE_ROW
from fleetmart.llm.suffix_automata import build_automaton, count_phrases
from fleetmart.sources.locations import materialize

UNDETERMINED = "und"

# Text normalized for parsing: lowercased and space-padded, with each run of non-letters collapsed to one space.
_LETTERS = (
    f"regexp_replace(concat(' ', lower({TEXT}), ' '), {text(r'[^\p{L}\p{M}]+')}, ' ')"
)
_HAS_LETTER = f"{TEXT} RLIKE {text(r'\p{L}')}"
_PASSAGE_LENGTH = 200
# Bits to encode a phrase's length or a literal byte, in addition to its offset in the sample.
_BITS_PER_PHRASE = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language label, the size of its training sample, and the edges of that sample's suffix automaton."""

    name: str
    sample_bytes: int
    automaton: np.ndarray


def train_language_models(
    docs: DataFrame,
    sample_texts: int = 1_000,
    sample_bytes: int = 65_536,
    max_languages: int = 256,
) -> list[LanguageModel]:
    """Build a suffix automaton for each `lang` from the labelled rows whose `text` contains a letter.

    Each language is trained on passages from about `sample_texts` distinct texts, selected by content hash up
    to `sample_bytes`. Duplicates count once. Each model uses at most 36 times `sample_bytes` of memory.

    Returns an empty list if there is no labelled text. Raises `ValueError` if there are more than
    `max_languages` labels.
    """
    uniform_hash = f"shiftrightunsigned(xxhash64(text), 11) / {2**53}"
    labelled = docs.select(
        "text", *aliased_columns(lang="string(lang)", draw=uniform_hash)
    ).filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    cutoff_expr = f"min(draw) + {sample_texts} / approx_count_distinct(draw)"
    lang_cutoffs = materialize(
        labelled.groupBy("lang").agg(*aliased_columns(last_draw=cutoff_expr)),
        "languages",
    )
    if lang_cutoffs.count() > max_languages:
        raise ValueError(f"there are more than {max_languages} language labels")
    sampled = (
        labelled.join(F.broadcast(lang_cutoffs), "lang")
        .filter("draw <= last_draw")
        .select("lang", "text")
        .distinct()
    )
    passages = sampled.selectExpr(
        "lang",
        f"explode(regexp_extract_all({_LETTERS}, '.{{1,{_PASSAGE_LENGTH}}}', 0)) AS passage",
    ).distinct()
    offset = f"sum(octet_length(passage)) {over_clause(['lang'], 'xxhash64(passage), passage')} - octet_length(passage)"
    training_passages = passages.select("*", *aliased_columns(offset=offset)).filter(
        f"offset < {sample_bytes}"
    )

    def build_model(passages: pa.Table) -> pa.Table:
        sample = "".join(passages.sort_by("offset")["passage"].to_pylist()).encode()[
            :sample_bytes
        ]
        edges = build_automaton(sample).tobytes()
        return pa.table(
            {
                "lang": passages["lang"][:1],
                "sample_bytes": [len(sample)],
                "edges": [edges],
            }
        )

    model_rows = (
        training_passages.groupBy("lang")
        .applyInArrow(build_model, "lang string, sample_bytes bigint, edges binary")
        .collect()
    )
    return [
        LanguageModel(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in sorted(model_rows)
    ]


def identify_languages(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Predict each document's language from its full text only, returning `doc_id`, `lang_pred` and `score`.

    The prediction is the language whose phrases encode the text in the fewest bits, with ties broken by name.
    A larger sample yields longer matches, so its phrases cost more bits. The score is the fraction of the text's
    bytes that extend a phrase in the predicted language: about 0.8 for prose in a trained language, and low for
    other scripts, gibberish, digits and symbols.

    Text that is null or has no letters is `UNDETERMINED` with a score of 0, as is all text if `models` is empty.
    Every row gets a result, even if its ID is null or duplicated, and empty input produces empty output.
    """
    return _predict_languages(docs, models).select(
        "document.doc_id", "lang_pred", "score"
    )


def keep_known_languages(
    docs: DataFrame, models: list[LanguageModel], min_score: float = 0.5
) -> DataFrame:
    """Keep the documents that contain a letter and score at least `min_score` in `identify_languages`.

    If `models` is empty, only documents with no letters are dropped.
    """
    if not models:
        return docs.filter(_HAS_LETTER)
    return (
        _predict_languages(docs, models)
        .filter(f"is_readable AND score >= {min_score}D")
        .select("document.*")
    )


def _predict_languages(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    texts = docs.select(
        *aliased_columns(
            document=WHOLE_ROW,
            letters=_LETTERS,
            is_readable=_HAS_LETTER,
            size=f"octet_length({TEXT}) + 2",
        )
    )
    if not models:
        return texts.select(
            "document", *aliased_columns(lang_pred=text(UNDETERMINED), score="0D")
        )
    automata = [model.automaton for model in models]
    bits_per_phrase = (
        np.log2([model.sample_bytes for model in models]) + _BITS_PER_PHRASE
    )

    def predict_segment(segment: list[bytes]) -> list[tuple[str, int]]:
        phrase_counts = count_phrases(segment, automata)
        best_indices = (phrase_counts * bits_per_phrase).argmin(axis=1)
        return [
            (models[best_idx].name, len(normalized_text) - int(counts[best_idx]))
            for normalized_text, counts, best_idx in zip(
                segment, phrase_counts, best_indices
            )
        ]

    @F.arrow_udf("name string, explained bigint")
    def predict_language(normalized_texts: pa.Array) -> pa.Array:
        predictions = [
            prediction
            for segment in split_into_segments(normalized_texts)
            for prediction in predict_segment(segment)
        ]
        return pa.array(
            predictions, pa.struct([("name", pa.string()), ("explained", pa.int64())])
        )

    return texts.withColumn("fit", predict_language("letters")).select(
        "document",
        "is_readable",
        *aliased_columns(
            lang_pred=f"if(is_readable, fit.name, {text(UNDETERMINED)})",
            score="if(is_readable, least(fit.explained / size, 1D), 0D)",
        ),
    )
