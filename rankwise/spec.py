"""Column names and constants of the ranking data model."""

from __future__ import annotations

TEXT_COLUMNS = ["institute_id", "name", "city", "state"]
NUMBER_COLUMNS = ["pr_score", "pr_rank", "score", "year", "overall_rank"]
DOUBLE_COLUMNS = ["pr_score", "pr_rank", "score"]
INT_COLUMNS = ["year", "overall_rank"]
# The nine columns of a ranking submission, in file order.
RANKING_COLUMNS = TEXT_COLUMNS + NUMBER_COLUMNS
LINEAGE_COLUMNS = ["revision", "reported_at", "loaded_at", "source_file"]
RAW_COLUMNS = ["row_id"] + RANKING_COLUMNS + LINEAGE_COLUMNS

KEY = "row_id"
SENTINEL = -1.0
# A score is valid only strictly inside this open interval.
SCORE_LOW = 35.0
SCORE_HIGH = 65.0

# Encoded columns, in the order of the similarity vector used for donor search.
INDEX_COLUMNS = [f"{c}_idx" for c in TEXT_COLUMNS]
VECTOR_COLUMNS = INDEX_COLUMNS + NUMBER_COLUMNS
CLEAN_COLUMNS = [KEY] + VECTOR_COLUMNS + ["was_imputed", "donor_id"]

LABEL = "year"
# Regression features, in model order: name, state, score, PR rank, institute ID.
FEATURE_SOURCES = ["name_idx", "state_idx", "score", "pr_rank", "institute_id_idx"]
FEATURE_COLUMNS = ["name_scaled", "state_scaled", "score_scaled", "pr_rank_scaled",
                   "institute_id_scaled"]
FEATURE_TERMS = ["name", "state", "score", "pr_rank", "institute_id"]

# Principal component inputs: perception score, perception rank, score.
PCA_COLUMNS = ["pr_score", "pr_rank", "score"]

# Header of a delivered ranking CSV file.
CSV_HEADER = "Institute ID,Name,City,State,PR Score,PR Rank,Score,Year,Rank"

SPLIT_SEED = 80
TRAIN_PER_10000 = 7000
