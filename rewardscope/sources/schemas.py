"""Declared schemas of every input and landed table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BLOCK_REWARDS = _schema(
    ("block_slot", LongType()),
    ("block_hash", StringType()),
    ("block_timestamp", TimestampType()),
    ("commission", LongType()),
    ("lamports", LongType()),
    ("post_balance", LongType()),
    ("pubkey", StringType()),
    ("reward_type", StringType()),
)

BLOCKS = _schema(
    ("slot", LongType()),
    ("block_hash", StringType()),
    ("block_timestamp", TimestampType()),
    ("height", LongType()),
    ("previous_block_hash", StringType()),
    ("transaction_count", LongType()),
    ("leader_reward", LongType()),
    ("leader", StringType()),
)

VALIDATOR_SNAPSHOTS = _schema(
    ("snapshot_date", StringType()),
    ("snapshot_timestamp", StringType()),
    ("vote_pubkey", StringType()),
    ("node_pubkey", StringType()),
    ("activated_stake_lamports", LongType()),
    ("activated_stake_sol", DoubleType()),
    ("commission", LongType()),
    ("last_vote", LongType()),
    ("root_slot", LongType()),
    ("epoch_vote_account", BooleanType()),
    ("status", StringType()),
    ("epoch_credits", StringType()),
)

JITO_MEV = _schema(
    ("epoch", LongType()),
    ("vote_account", StringType()),
    ("identity_account", StringType()),
    ("mev_rewards_lamports", LongType()),
    ("mev_rewards_sol", DoubleType()),
    ("mev_commission_bps", LongType()),
    ("priority_fee_rewards_lamports", LongType()),
    ("priority_fee_rewards_sol", DoubleType()),
    ("running_jito", BooleanType()),
    ("running_bam", BooleanType()),
    ("active_stake_sol", DoubleType()),
    ("total_network_mev_lamports", LongType()),
    ("total_network_mev_sol", DoubleType()),
)

SOL_PRICES = _schema(("date", StringType()), ("sol_price_usd", DoubleType()))

RAW_SOL_PRICE = _schema(("tick_ms", LongType()), ("date", StringType()), ("sol_price_usd", DoubleType()))

FEE_BREAKDOWN = _schema(("series", StringType()), ("date", LongType()), ("value", DoubleType()))

VOTE_ACCOUNT_PAYLOADS = _schema(
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

MEV_EPOCH_PAYLOADS = _schema(
    ("fetched_at", TimestampType()),
    ("epoch", LongType()),
    ("page", IntegerType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

NETWORK_MEV_PAYLOADS = _schema(
    ("fetched_at", TimestampType()),
    ("epoch", LongType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

PRICE_CHART_PAYLOADS = VOTE_ACCOUNT_PAYLOADS

# Bodies of landed payloads: only the fields the jobs read.
ACCOUNT = StructType(
    [
        StructField("votePubkey", StringType()),
        StructField("nodePubkey", StringType()),
        StructField("activatedStake", LongType()),
        StructField("commission", LongType()),
        StructField("lastVote", LongType()),
        StructField("rootSlot", LongType()),
        StructField("epochVoteAccount", BooleanType()),
        StructField("epochCredits", ArrayType(ArrayType(LongType()))),
    ]
)

VOTE_ACCOUNTS_BODY = StructType(
    [
        StructField(
            "result",
            StructType([StructField("current", ArrayType(ACCOUNT)), StructField("delinquent", ArrayType(ACCOUNT))]),
        )
    ]
)

MEV_VALIDATOR = StructType(
    [
        StructField("vote_account", StringType()),
        StructField("identity_account", StringType()),
        StructField("mev_rewards", LongType()),
        StructField("mev_commission_bps", LongType()),
        StructField("priority_fee_rewards", LongType()),
        StructField("running_jito", BooleanType()),
        StructField("running_bam", BooleanType()),
        StructField("active_stake", LongType()),
    ]
)

MEV_PAGE_BODY = StructType([StructField("epoch", LongType()), StructField("validators", ArrayType(MEV_VALIDATOR))])

NETWORK_MEV_BODY = StructType(
    [
        StructField("epoch", LongType()),
        StructField("total_network_mev_lamports", LongType()),
        StructField("jito_stake_weight_lamports", LongType()),
    ]
)

PRICE_CHART_BODY = StructType([StructField("prices", ArrayType(ArrayType(DoubleType())))])

VALIDATOR_SNAPSHOT_ARCHIVE = _schema(
    ("snapshot_date", StringType()),
    ("snapshot_timestamp", StringType()),
    ("vote_pubkey", StringType()),
    ("node_pubkey", StringType()),
    ("activated_stake_lamports", LongType()),
    ("commission", LongType()),
    ("status", StringType()),
)

BLOCK_REWARDS_ARCHIVE = StructType([*BLOCK_REWARDS.fields, StructField("extract_date", StringType())])

LEADER_SCHEDULE = _schema(("slot", LongType()), ("slot_timestamp", TimestampType()), ("leader", StringType()))

TABLES: dict[str, StructType] = {
    "block_rewards": BLOCK_REWARDS,
    "blocks": BLOCKS,
    "validator_snapshots": VALIDATOR_SNAPSHOTS,
    "validator_snapshot_archive": VALIDATOR_SNAPSHOT_ARCHIVE,
    "leader_schedule": LEADER_SCHEDULE,
    "jito_mev": JITO_MEV,
    "sol_prices": SOL_PRICES,
    "fee_breakdown": FEE_BREAKDOWN,
    "vote_account_payloads": VOTE_ACCOUNT_PAYLOADS,
    "mev_epoch_payloads": MEV_EPOCH_PAYLOADS,
    "network_mev_payloads": NETWORK_MEV_PAYLOADS,
    "price_chart_payloads": PRICE_CHART_PAYLOADS,
    "price_chart_archive": PRICE_CHART_PAYLOADS,
    "block_rewards_archive": BLOCK_REWARDS_ARCHIVE,
}
