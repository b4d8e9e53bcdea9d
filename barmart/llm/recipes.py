"""Standard operator settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barmart.llm.bpe import Vocabulary
from barmart.llm.frames import with_cumulative_offset
from barmart.llm.mixing import Curriculum, SizedCorpus

TOXICITY_THRESHOLD = 0.7

# Mixing weights at the start, middle and end of training, integrating to 5, 2 and 1. The
# highest-weight sources are front-loaded, and the lowest-weight sources ramp up late.
_SCHEDULES = [[6.0, 5.0, 4.0], [1.5, 2.5, 1.5], [0.5, 0.5, 2.5]]


def build_standard_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum with a budget of 1.5x the corpus word count and at most 2 epochs per source.

    The three schedules are assigned round-robin to sources sorted by code point, nulls last.
    """
    corpus = SizedCorpus(docs)
    sources = corpus.sources.selectExpr(
        "source", "source IS NULL AS unnamed", "1L AS turns"
    )
    schedule_index = (col("offset") % len(_SCHEDULES)).cast("int")
    schedules = with_cumulative_offset(sources, ["unnamed", "source"], "turns").select(
        "source", lit(_SCHEDULES)[schedule_index].alias("weights")
    )
    total_words = corpus.sources.agg(F.sum("source_size")).first()[0] or 0
    return corpus.plan(schedules, budget=1.5 * total_words, max_epochs=2)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.read(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )
