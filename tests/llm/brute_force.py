"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import itertools
import re
from collections import Counter

# Each rule is (kind, pattern, capture group to measure, minimum group length).
BASE_SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def find_base_secrets(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_SECRET_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def deduplicate_passages(texts: list[str | None], size: int) -> list[tuple[bytes, int]]:
    """Remove repeated byte windows in order and return (kept bytes, removed run count) per text."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        is_kept = [True] * len(content)
        for start in range(len(content) - size + 1):
            if content[start : start + size] in seen:
                is_kept[start : start + size] = [False] * size
            seen.add(content[start : start + size])
        removed_runs = sum(not kept for kept, _ in itertools.groupby(is_kept))
        results.append((bytes(itertools.compress(content, is_kept)), removed_runs))
    return results


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, char_a in enumerate(left, 1):
        previous, costs = costs, [i]
        for j, char_b in enumerate(right):
            costs.append(
                min(
                    previous[j] + (char_a != char_b), previous[j + 1] + 1, costs[-1] + 1
                )
            )
    return costs[-1]


def deduplicate_lines(texts: list[str], max_edits: int) -> list[str]:
    seen: set[str] = set()

    def should_keep(line: str) -> bool:
        if not line.strip(" \t\r"):
            return True
        is_duplicate = line in seen or any(
            abs(len(line) - len(other)) <= max_edits
            and edit_distance(line, other) <= max_edits
            for other in seen
        )
        seen.add(line)
        return not is_duplicate

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return {tuple(words[start : start + size]) for start in starts}


def connected_components(
    texts: list[str | None], shingle_size: int, min_percent: int
) -> list[int]:
    """Link texts by Jaccard similarity and label each with the smallest index in its component."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= min_percent * len(left | right):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def top_k(queries: dict, candidates: dict, k: int) -> list[tuple[int, int, int, int]]:
    """Return the top k (query, rank, candidate, score) rows per query by sparse dot product."""
    results = []
    for query_id, query in queries.items():
        ranked = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                candidate_id,
            )
            for candidate_id, vector in candidates.items()
            if candidate_id != query_id
        )
        results += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_leaf(*fields) -> str:
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // arity], pos % arity
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [sha256(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def merkle_proofs(
    partitions: list[str | None], leaves: list[str], arity: int
) -> list[tuple]:
    """Return (proof steps, subroot, root) per leaf. Leaves must be ordered within each partition."""
    keys = sorted(
        set(partitions), key=lambda key: (key is not None, (key or "").encode())
    )
    leaf_indices = [
        [i for i, partition in enumerate(partitions) if partition == key]
        for key in keys
    ]
    subtrees = [
        merkle_tree([leaves[i] for i in indices], arity) for indices in leaf_indices
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], arity)
    proofs_by_index = {
        index: (steps + subroot_proof, subroot, root)
        for indices, (subroot, proofs), subroot_proof in zip(
            leaf_indices, subtrees, subroot_proofs
        )
        for index, steps in zip(indices, proofs)
    }
    return [proofs_by_index[index] for index in range(len(leaves))]


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def divergence(
    docs: list[tuple], min_documents: int, top_terms: int, scale: int
) -> list[tuple]:
    """Rank source-pair distances and overrepresented terms for (lang, source, text) rows."""
    docs = [(lang or "", source or "", terms(text)) for lang, source, text in docs]
    findings = []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [
            (source, tokens) for doc_lang, source, tokens in docs if doc_lang == lang
        ]
        doc_freq = Counter(term for _, tokens in lang_docs for term in set(tokens))
        vocab = [term for term in doc_freq if doc_freq[term] >= min_documents]
        counts = {source: Counter() for source, _ in lang_docs} | {None: Counter()}
        for source, tokens in lang_docs:
            counts[source].update(tokens)
            counts[None].update(tokens)
        totals = {
            source: sum(freq[term] + 5 for term in vocab)
            for source, freq in counts.items()
        }
        distributions = {
            source: {
                term: 1 + scale * (freq[term] + 5) // totals[source] for term in vocab
            }
            for source, freq in counts.items()
        }
        baseline = distributions.pop(None)
        for source, shares in distributions.items():
            other_sources = distributions.keys() - {source}
            distances = {
                other: sum(abs(shares[t] - distributions[other][t]) for t in vocab)
                for other in other_sources
            }
            excess = {
                t: shares[t] - baseline[t]
                for t in vocab
                if counts[source][t] and shares[t] > baseline[t]
            }
            for kind, scores, limit in (
                ("pair", distances, None),
                ("term", excess, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                findings += [
                    (lang, source, kind, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(findings)


def hits(text: str, items: dict[int, str], window: int) -> tuple[int, int, list[str]]:
    """Return (word count, number of words covered by benchmark n-grams, matching item IDs)."""

    def tokenize(text: str) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in zip(items, map(tokenize, items.values())):
        size = min(window, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(doc_words)):
            if size and doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(doc_words), len(hit_positions), sorted(matched_ids)


def licences(text: str, catalogue: dict[str, str], spellings: dict[str, str]) -> tuple:
    """Return the full-text licence match and all licences matching the text, a paragraph or a line.

    Copyright notices must be on their own lines, which are treated as blank.
    """
    text = re.sub(r"(?m)^Copyright \(c\).*", "", text)

    def normalize(part: str) -> list[str]:
        return [spellings.get(word, word) for word in re.findall(r"\w+", part.lower())]

    def match_licences(*parts: str) -> list[str]:
        normalized = [normalize(part) for part in parts]
        return sorted(
            name for name, body in catalogue.items() if normalize(body) in normalized
        )

    full_match = min(match_licences(text), default=None)
    return full_match, match_licences(text, *text.split("\n\n"), *text.split("\n"))
