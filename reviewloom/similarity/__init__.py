"""Nearest neighbour search over reviews and stored vectors.

Every search has three steps. Exact duplicates are removed (``copies``). An index selects the candidate pairs
(``buckets``, ``cells``). Candidates are then compared in chunks of bounded size (``tiles``, ``blocks``), each of which
returns only its top matches.
"""
