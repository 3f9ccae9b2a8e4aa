import random
import subprocess
import sys

import numpy as np
import pyarrow as pa

from rookery.llm import lattice_lm, queries


def test_stretches_do_not_change_scores_or_use(monkeypatch):
    pieces = lattice_lm.Pieces(queries.vocabulary())
    rng = random.Random(3)
    words = pa.array(["".join(rng.choices("etaoin shrdlu", k=k)).encode() for k in (1, 5, 40, 40, 333)], pa.binary())
    whole = lattice_lm._score_words(words, pieces, fit=True)
    monkeypatch.setattr(lattice_lm, "_CELLS", 1)
    cut = lattice_lm._score_words(words, pieces, fit=True)
    assert np.allclose(whole[0], cut[0]) and np.allclose(whole[1], cut[1])


_LONG = """
import resource, pyarrow as pa
from rookery.llm import lattice_lm, queries
pieces = lattice_lm.Pieces(queries.vocabulary())
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
lattice_lm._score_words(pa.array([b"ab" * 150_000], pa.binary()), pieces)
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before)
"""


def test_a_long_word_takes_little_memory():
    used = subprocess.run([sys.executable, "-c", _LONG], capture_output=True, text=True, check=True).stdout
    assert int(used.split()[-1]) < 120_000  # kilobytes, for 300,000 bytes of text
