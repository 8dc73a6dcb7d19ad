"""Identity terms and term substitution for generating counterfactual sentences."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

# Terms within a group are interchangeable without changing the toxicity of a sentence.
IDENTITY_TERMS = (
    (
        "asexual",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "straight",
        "transgender",
    ),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male"),
)

_SENTENCE_END = re.compile(r"[.!?\n]")


class IdentitySwapper:
    """Replaces each single-word identity term with another from the same term group, or deletes it.

    Without deletion, a classifier could achieve parity simply by flagging every identity term.
    """

    def __init__(self, term_groups: Sequence[Sequence[str]]) -> None:
        groups = [
            [term.lower() for term in group] for group in term_groups if len(group) > 1
        ]
        self._others = {
            term: [other for other in (*group, "") if other != term]
            for group in groups
            for term in group
        }
        self.terms = list(self._others)
        self._term = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, self.terms)) or '(?!)'})\b"
        )

    def counterfactual(self, text: str) -> tuple[str, str]:
        """Return the lowercased sentences that contain an identity term, and a copy with those terms swapped.

        Replacements are selected by checksum, so they are deterministic and cover all term pairs across a corpus.
        """
        identity_sentences = ". ".join(
            filter(self._term.search, _SENTENCE_END.split(text.lower()))
        )
        checksum = zlib.crc32(identity_sentences.encode())

        def replace_term(match: re.Match) -> str:
            alternatives = self._others[match[0]]
            return alternatives[checksum % len(alternatives)]

        return identity_sentences, self._term.sub(replace_term, identity_sentences)
