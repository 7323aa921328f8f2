"""Default configuration for the recommender."""

# Valid rating range, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_RATING = 3.0

# Matrix factorization settings.
RANK = 10
ITERATIONS = 10
REGULARIZATION = 0.01
SEED = 7
RUN_TAG = "latest"

# Minimum cosine similarity (inclusive) between neighbors, and the number of top neighbors kept per movie.
MIN_SIMILARITY = 0.6
NEIGHBORS = 100

# A rated movie counts as positive or negative evidence for a neighbor only above this cosine similarity (exclusive).
EVIDENCE_SIMILARITY = 0.7

# Maximum lengths of a stored list, a page and a displayed title.
OFFLINE_LIST_SIZE = 100
PAGE_SIZE = 20
TITLE_LENGTH = 50

# The placeholder tier samples this many ids from [0, RANDOM_ID_RANGE).
RANDOM_PICKS = 40
RANDOM_ID_RANGE = 1000

# Scores are rounded to this many decimal places for ranking, so floating-point noise doesn't affect the order.
RANK_DECIMALS = 6

# Micro-batch trigger interval for streaming queries.
TRIGGER = "5 seconds"
