"""Production settings shared by the entry points and the corpus pipeline."""

import os

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from lendscope.llm.mixing import Mixture

MIN_PASSAGE_BYTES = 50
MIN_LINE_CHARS = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
NUM_NEIGHBOURS = 10
QUERY_STRIDE = 100
SEQUENCE_TOKENS = 2048
MIN_TERM_DOCUMENTS = 3
TOP_OVERREPRESENTED_TERMS = 200
MAX_PHRASE_WORDS = 4
MIN_PHRASE_COUNT = 30
ABSORBED_PERCENT = 80
TOP_PHRASES = 2000
TOKENIZER = "word_bpe_49k.json"
MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_epochs=2)

# Each rule is (host suffix, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
