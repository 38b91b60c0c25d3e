"""Parameters shared by the jobs, with their default values."""

from __future__ import annotations

# Voxel size of the segmentation (nm per voxel along x, y, z); box bounds are
# snapped to this grid before any in-box selection.
DEFAULT_RESOLUTION: tuple[float, float, float] = (8.0, 8.0, 40.0)

# Points farther than this (nm, inclusive) from their nearest chunk are not
# pooled into the chunk's label.
POOLING_THRESHOLD_NM: float = 5000.0

# Number of embedding components used by the classifier.
EMBEDDING_COMPONENTS: int = 64

# Review limits: nodes per box and label in a property document, level-6
# nodes per box and label in the review sample, targets per box in trial mode.
PROPERTY_NODE_CAP: int = 10_000
REVIEW_SAMPLE_SIZE: int = 200
TRIAL_TARGETS: int = 50

# Display colour of each label: the first six colours of the "tab10" palette,
# assigned to the labels in this order.
LABEL_COLORS: dict[str, str] = {
    "dendrite": "#1f77b4",
    "axon": "#ff7f0e",
    "glia": "#2ca02c",
    "perivascular": "#d62728",
    "soma": "#9467bd",
    "thick/myelin": "#8c564b",
}

# Levels of the node rollup, in review order, with the column holding the id.
ROLLUP_LEVELS: tuple[tuple[str, str], ...] = (
    ("root", "root_id"),
    ("level6", "level6_id"),
    ("level4", "level4_id"),
)

# Dataset versions: embeddings are indexed by object ids of SOURCE_VERSION,
# everything else uses object ids of TARGET_VERSION.
SOURCE_VERSION: int = 943
TARGET_VERSION: int = 1078

# Seeds of the two independent hashes used for the per-node random value and
# for the review sample draw.
RANDOM_VALUE_SEED: int = 17
SAMPLE_SEED: int = 29
