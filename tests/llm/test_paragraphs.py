import random
from itertools import combinations

import pytest

from footfall.llm import banding, paragraphs
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
    replace_word,
)
from tests.llm.test_simhash import find_connected_components


def test_tuned_bands_meet_recall_target():
    assert banding.tune_bands(0.8) == (14, 4)
    for threshold in (0.5, 0.8, 0.95):
        assert banding.tune_bands(threshold).collision_chance(threshold) >= 0.999


def variants():
    """Generate groups of edited texts with pairwise similarities on both sides of the threshold."""
    rng, texts = random.Random(3), set()
    for length, num_edits in [(120, 1), (100, 2), (52, 1), (30, 1)]:
        for _ in range(60):
            text = generate_text(length, length)
            for _ in range(num_edits):
                text = replace_word(text, rng.randrange(length), rng.choice("wxyz"))
            texts.add(text)
    for extra in range(1, 16):
        texts |= {
            generate_text("core", 44),
            f"{generate_text('core', 44)} {generate_text(extra, extra, 'bb')}",
        }
    return sorted(texts) + [generate_text(f"alone {n}", 5 + n) for n in range(40)]


@pytest.mark.parametrize("slice_members", [512, 4])
def test_clusters_match_all_pairs_comparison(spark, slice_members):
    texts = variants()
    shingles = [
        set(zip(*[text.split()[offset:] for offset in range(5)])) for text in texts
    ]
    pairs = combinations(enumerate(shingles), 2)
    similar_pairs = [
        (m, n) for (m, a), (n, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)
    ]
    paragraphs_df = spark.createDataFrame(
        [*enumerate(texts), (0, texts[0])], "paragraph long, text string"
    )
    clusters = banding.cluster_paragraphs(
        paragraphs_df, 5, slice_members=slice_members
    ).collect()
    assert find_connected_components(
        range(len(texts)), clusters
    ) == find_connected_components(range(len(texts)), similar_pairs)


def test_removes_later_duplicates_near_duplicates_and_repeated_passages(spark):
    line = generate_text("line", 49)
    passage = generate_text("passage", 51)
    shorter_line = generate_text("shorter", 48)
    unique = [generate_text(f"own {n}", 30, "bb") for n in range(6)]
    first_doc = f"{line}\n{shorter_line}\nOnly four words here\n{unique[0]} {passage} {unique[1]}"
    # Changing one word in 49 gives a Jaccard similarity of exactly 0.8; one in 48 falls below it.
    below_threshold = (
        replace_word(shorter_line, 20, "changed") + "\nOnly four words here"
    )
    cases = {
        1: (first_doc, first_doc),
        2: (f"{replace_word(line, 20, 'changed')}\n{below_threshold}", below_threshold),
        3: (f"{unique[2]} {passage} {unique[3]}", f"{unique[2]}  {unique[3]}"),
        4: (
            f"{unique[4]}\n  {line.upper()}\n{unique[4]}\n{unique[5]}",
            f"{unique[4]}\n{unique[5]}",
        ),
        5: (first_doc, ""),
    }
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    result = paragraphs.find_duplicate_paragraphs(docs)
    deduplicated = {row.doc_id: row.kept.decode() for row in result.cut.collect()}
    assert deduplicated == {doc_id: expected for doc_id, (_, expected) in cases.items()}
    duplicate_source_pairs = {
        (row.doc_id, row.kept_in) for row in result.removals.collect()
    }
    assert duplicate_source_pairs == {(2, 1), (3, 1), (4, 1), (4, 4), (5, 1)}


def get_deduplicated_texts(spark, rows):
    deduplicated_df = paragraphs.find_duplicate_paragraphs(documents(spark, rows)).cut
    return {row.doc_id: row.kept.decode() for row in deduplicated_df.collect()}


def excerpt(text, start, end):
    return " ".join(text.split(" ")[start:end])


def embed_passage(seed, passage):
    return f"{generate_text(f'before {seed}', 30, 'bb')} {seed} {passage} {seed} {generate_text(seed, 30, 'cc')}"


def test_removes_excerpt_regardless_of_source_duplicate_count(spark):
    cases = []
    for num_copies in (25, 2000):
        source = generate_text(num_copies, 200)
        cases += [(source, source), *[(source, "")] * (num_copies - 1)]
        cases.append(
            (
                embed_passage(num_copies, excerpt(source, 70, 135)),
                embed_passage(num_copies, ""),
            )
        )
    texts, expected = zip(*cases)
    assert get_deduplicated_texts(spark, enumerate(texts)) == dict(enumerate(expected))


def reference_window_dedup(texts):
    seen = set()
    for words in map(str.split, texts):
        duplicate_positions = set()
        for pos, window in enumerate(zip(*[words[offset:] for offset in range(50)])):
            if window in seen:
                duplicate_positions.update(range(pos, pos + 50))
            seen.add(window)
        yield [word for pos, word in enumerate(words) if pos not in duplicate_positions]


def test_removes_overlapping_and_staggered_excerpts_and_keeps_sources(spark):
    overlapped = generate_text("overlapped", 150)
    quoted = generate_text("quoted", 300)
    period = generate_text("period", 60)
    two_lines = f"{generate_text('upper', 100)} \n{generate_text('lower', 100)}"
    passages = [excerpt(overlapped, start, start + 60) for start in (0, 30, 60, 62)]
    passages += [excerpt(two_lines, start, start + 100) for start in range(0, 101, 5)]
    passages += [excerpt(quoted, 0, 100), quoted]
    passages += [excerpt(quoted, start, start + 100) for start in range(0, 201, 5)]
    texts = [overlapped, two_lines, f"thrice {period} {period} {period}"]
    texts += [embed_passage(n, passage) for n, passage in enumerate(passages)]
    deduplicated = get_deduplicated_texts(spark, enumerate(texts))
    assert [deduplicated[n].split() for n in sorted(deduplicated)] == list(
        reference_window_dedup(texts)
    )


def test_removes_first_occurrence_of_passage_if_near_duplicate(spark):
    line = generate_text("line", 60)
    edited = replace_word(line, 30, "changed")
    deduplicated = get_deduplicated_texts(
        spark, enumerate([line, embed_passage(1, edited), embed_passage(2, edited)])
    )
    assert deduplicated == {0: line, 1: embed_passage(1, ""), 2: embed_passage(2, "")}


def test_removes_only_previously_seen_text_from_edge_cases(spark):
    rows = edge_case_documents()
    passage = generate_text("shared", 70)
    near_duplicate_rows = [
        (20, f"{generate_text(20, 80)} end"),
        (21, generate_text(20, 80)),
    ]
    docs = with_clashing_columns(documents(spark, rows + near_duplicate_rows))
    deduplicated_df = paragraphs.remove_duplicate_paragraphs(docs)
    assert deduplicated_df.dtypes == docs.dtypes

    duplicate_text = dict(rows)[8]
    edge_case_text = dict(rows)[10]
    for duplicate in [(7, duplicate_text), (8, duplicate_text), (None, passage)]:
        rows.remove(duplicate)
    lines = edge_case_text.split("\n")
    changed = {
        10: "\n".join(lines[:4] + lines[5:]),
        2**62: dict(rows)[2**62].replace(passage, ""),
    }
    expected = [
        (id_, changed.get(id_, text or ""))
        for id_, text in rows + near_duplicate_rows[:1]
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert paragraphs.remove_duplicate_paragraphs(documents(spark, [])).count() == 0
