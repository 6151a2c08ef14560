import math

import numpy as np
import pytest

from harborlens.llm import embedding_dedup
from harborlens.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node int, tile string"


def brute_force(rows):
    sound = [(i, np.array(v, np.float64)) for i, v in rows if i is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    links, root = {i: 0 for i, _ in sound}, {i: i for i, _ in sound}
    for n, (i, a) in enumerate(sound):
        for j, b in sound[:n]:
            if len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.95:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return sorted(((i, links.get(i, 0), root.get(i, i), root.get(i, i) == i) for i, _ in rows), key=repr)


def made_up_vectors():
    """Groups of ever more changed copies, some just at the threshold, and odd vectors."""
    rng = np.random.default_rng(5)
    out = []
    for _ in range(25):
        v = rng.normal(size=16) * rng.choice([0.01, 1, 300])
        for _ in range(rng.integers(1, 9)):
            out.append(v.tolist())
            v = v + rng.normal(size=16) * np.abs(v).mean() * rng.choice([0, 0.05, 0.3, 0.33])
    out += [[1.0] * 16] * 12
    out += [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None, *[1.0] * 15], [1.0] * 8, [-1.0] * 16]
    out = [None if v is None else [None if x is None else float(np.float32(x)) for x in v] for v in out]
    return [(i * 7 % 1009, v) for i, v in enumerate(out)] + [(None, [1.0] * 16)]


@pytest.mark.parametrize(("tile", "pairs"), [(embedding_dedup.TILE, embedding_dedup.PAIRS), (40, 7)])
def test_links_match_all_pairs(spark, tile, pairs, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    monkeypatch.setattr(embedding_dedup, "PAIRS", pairs)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, near_duplicate_vectors(vectors).collect()), key=repr) == brute_force(rows)
    assert near_duplicate_vectors(vectors.limit(0)).collect() == []


def test_rounding_error_is_bounded():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 24)) * np.exp(rng.normal(size=(300, 24)) * 2)
    tile = embedding_dedup.Tile(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    rounded = tile.int8 * tile.scale[:, None]
    error = np.abs(unit @ unit.T - rounded @ rounded.T)
    assert (error <= tile.error[:, None] + tile.error + tile.error[:, None] * tile.error).all()
