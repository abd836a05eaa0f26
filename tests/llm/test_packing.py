"""Test histogram-based sequence packing against a reference best-fit decreasing implementation."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hazeline.llm import queries
from hazeline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, pack_ids, generate_random_text, unpack_ids


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_sequence_loads(placements):
    """Return the sorted token counts of all sequences, asserting that pieces are contiguous."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 20)
        for rank in range(slots.stop_rank - slots.first_rank)
        for sequence_index, slot_index in [divmod(rank, slots.each)]
    ]
    assert get_sequence_loads(placements) == compute_best_fit_loads(lengths, 20)


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}))
        < 30_000
    )


def test_plan_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_packing_preserves_all_tokens_of_edge_case_documents(corpus, ids_of):
    texts = [*EDGE_CASE_TEXTS, generate_random_text(1, 20_000), "one " * 63]
    pieces = split_into_pieces(corpus(texts, piece="clash"), 0, 64)
    with_name_collisions = pieces.withColumns(
        dict.fromkeys(["rank", "row", "split", "offset"], lit("x"))
    )
    pieces_by_doc = defaultdict(dict)
    for row in assemble_sequences(
        pack_pieces(with_name_collisions, 64, splits=4)
    ).collect():
        assert row.n_tokens == len(unpack_ids(row.ids)) <= 64
        stops = [*row.offsets[1:], None]
        for doc_id, piece, start, stop in zip(
            row.doc_ids, row.pieces, row.offsets, stops
        ):
            pieces_by_doc[doc_id][piece] = unpack_ids(row.ids)[start:stop]
    for doc_id, text in enumerate(texts):
        ids = [*ids_of(text), 0]
        assert pieces_by_doc[doc_id] == {
            offset // 64: ids[offset : offset + 64] for offset in range(0, len(ids), 64)
        }


def test_duplicate_rows_and_null_ids_get_separate_slots(corpus):
    packed = pack_pieces(
        split_into_pieces(corpus(["a"] * 5, [1, 1, 1, None, None]), 0, 4), 4
    )
    assert get_sequence_loads(
        collect_sorted_rows(packed, "sequence_id", "offset", "length")
    ) == [2, 4, 4]


def test_empty_corpus_produces_no_sequences(corpus):
    assert assemble_sequences(pack_pieces(split_into_pieces(corpus([]), 0))).isEmpty()


def test_query_packs_all_pieces(spark, tiny, tiny_texts, ids_of):
    packed = queries.histogram_packing(spark, tiny).toArrow()
    assert collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (
            doc_id,
            offset // 2048,
            offset,
            len(ids[offset : offset + 2048]),
            crc32(pack_ids(ids[offset : offset + 2048])),
        )
        for doc_id, text in tiny_texts.items()
        for ids in [[*ids_of(text), 0]]
        for offset in range(0, len(ids), 2048)
    ]
    loads = get_sequence_loads(
        collect_sorted_rows(packed, "sequence_id", "offset", "length")
    )
    assert loads == compute_best_fit_loads(packed["length"].to_pylist(), 2048)
