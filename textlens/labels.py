"""Shared constants for class labels, dataset splits and column names."""

HUMAN = 0
GENERATED = 1
LABELS = (HUMAN, GENERATED)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)

# Text columns of a wide table: the human-written abstract, then one version per language model.
HUMAN_COLUMN = "original_abstract"
GENERATED_SUFFIX = "_generated_abstract"
GENERATED_COLUMNS = (
    "allam_generated_abstract",
    "jais_generated_abstract",
    "llama_generated_abstract",
    "openai_generated_abstract",
)
ABSTRACT_COLUMNS = (HUMAN_COLUMN, *GENERATED_COLUMNS)
