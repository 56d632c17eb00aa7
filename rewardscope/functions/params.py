"""Constants of the validator-economics model.

Each value is the default of a keyword parameter somewhere in ``plans``; a
caller who models a different network or cost base passes its own.
"""

# 1 SOL is 1e9 lamports.  Kept as a double: dividing an exact integer sum by a
# double keeps every lamport, where a decimal division would truncate.
LAMPORTS_PER_SOL = 1e9

# Fixed cost of casting votes, in SOL per day.  A validator earning less is
# "underwater".
VOTE_COST_SOL = 1.1

# Monthly operating costs in USD used for the break-even prices (low, mid,
# high); the network-risk mart uses the mid cost.
MONTHLY_COSTS_USD = (1000.0, 2000.0, 3000.0)
RISK_MONTHLY_COST_USD = 2000.0

# Calendar conversions.
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365
DAYS_PER_EPOCH = 2.5

# Share of block fees that is base fee and priority fee.
BASE_FEE_SHARE = 0.218
PRIORITY_FEE_SHARE = 0.782

# Concentration: the control threshold in percent (33, not one third), the
# top-N cut-offs, and the cap above which a day is treated as an outlier.
CONTROL_PCT = 33
TOP_N = (10, 50, 100)
OUTLIER_VALIDATORS = 10_000
TRAILING_DAYS = 30

# Reward type of vote rewards, compared exactly (case and spaces matter).
VOTING = "Voting"

# Validator status in a snapshot.
CURRENT = "current"
DELINQUENT = "delinquent"

# Epochs: the MEV per-day rate spreads the four completed epochs before the
# latest one over a fixed 4 x 2.5 days; the sampled MEV history keeps every
# tenth epoch from 400.
MEV_RATE_EPOCHS = 4
RECENT_EPOCHS = 5
SAMPLE_FIRST_EPOCH = 400
SAMPLE_EPOCH_STEP = 10

# Anchor of the approximate calendar for epochs: epoch 950 began on 2026-04-02.
ANCHOR_EPOCH = 950
ANCHOR_DATE = "2026-04-02"

# Default as-of date and window of the extracts, and start of the block
# concentration window.
EXTRACT_AS_OF = "2026-04-02"
EXTRACT_DAYS = 90
BLOCKS_SINCE = "2026-03-01"

# Daily revenue above which a validator is a high earner, in SOL.
HIGH_EARNER_SOL = 500.0

# Stake tiers, in SOL of activated stake, tested after the underwater check.
TOP_TIER_STAKE = 1_000_000
MID_TIER_STAKE = 100_000

# Labels of the classification ladders.  In each ladder the first match wins
# and NULL falls through to the last label.
VALIDATOR_TIERS = (  # mean daily reward thresholds in SOL
    (10.0, "whale"),
    (2.0, "medium"),
    (1.1, "small_profitable"),
)
VALIDATOR_TIER_ELSE = "underwater"

RISK_LEVELS = (  # percent of validators fully profitable
    (80.0, "low_risk"),
    (50.0, "moderate_risk"),
    (30.0, "high_risk"),
)
RISK_LEVEL_ELSE = "critical_risk"

DECENTRALIZATION = (  # Nakamoto coefficient
    (30, "healthy"),
    (20, "moderate"),
    (10, "concerning"),
)
DECENTRALIZATION_ELSE = "critical"

# Stake-tier names, in report order.
TIER_TOP = "1. Top tier (1M+ SOL)"
TIER_MID = "2. Mid tier (100k-1M)"
TIER_SMALL = "3. Small profitable"
TIER_UNDERWATER = "4. Underwater"

# Rank buckets of the concentration reports: inclusive upper rank and name.
RANK_BUCKETS = (
    (10, "Top 10"),
    (20, "Top 11-20"),
    (50, "Top 21-50"),
    (100, "Top 51-100"),
)
RANK_BUCKET_ELSE = "Remaining"

# Fee series of the fee breakdown export.
BASE_FEES = "Base Fees"
PRIORITY_FEES = "Priority Fees"
