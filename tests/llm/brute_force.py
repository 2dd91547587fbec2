"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Iterable, Mapping

from xxhash import xxh64_intdigest

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            smaller, larger = sorted(
                [component_by_node[left], component_by_node[right]], key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_components(
    fingerprints: Mapping[int, int], max_distance: int = 4
) -> dict[int, int]:
    """Find connected components of IDs whose unsigned fingerprints are within Hamming distance ``max_distance``."""
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def allocate_targets(
    sizes: Mapping, weights: Mapping, total: float, max_epochs: int = 3
) -> dict:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    capped = {}
    while uncapped_weight := sum(weights[source] for source in sizes.keys() - capped):
        shares = {
            s: (total - sum(capped.values())) * weights[s] / uncapped_weight
            for s in sizes.keys() - capped
        }
        if not (
            newly_capped := {
                s: max_epochs * sizes[s]
                for s, share in shares.items()
                if share > max_epochs * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped
    return dict.fromkeys(sizes, 0) | capped
