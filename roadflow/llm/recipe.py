"""Production settings shared by the named queries and the corpus pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadflow.llm.mixing import MixPlan, plan_mix, assign_cyclic_weights
from roadflow.llm.tokenizing import tokenize_documents, get_tokenizer_path

# A single clean word in a known language scores above this threshold; text mostly in another script does not.
MIN_LANGUAGE_SCORE = 0.25
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096


def plan_source_mix(documents: DataFrame) -> MixPlan:
    """Build the source mixing plan using the production weights, budget and repeat limit."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_REPEATS,
    )


def pieces(
    documents: DataFrame,
    tokenizer_folder: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents into chunks of at most ``SEQUENCE_LENGTH`` tokens."""
    path = get_tokenizer_path(TOKENIZER, tokenizer_folder)
    return tokenize_documents(
        documents, path, END_ID, SEQUENCE_LENGTH, word_by_word=True, carried=carried
    )
