"""Finding licence texts by the digest of their canonical form.

Licences are copied with other line breaks, capitals, punctuation, spellings
and copyright holders.  A canonical form evens these out, so that one digest
stands for all such copies, and a hash join finds them among any number of
texts.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.llm.texts import map_texts

# Lines that only say who owns the text: "copyright" or its sign, with a year or "(c)".
OWNER = regex.compile(r"(?m)^[^\p{L}\p{N}©\n]*(?:copyright[^\n]{0,20}(?:\(c\)|©|\d{4})|©|\(c\)\s*\d{4})[^\n]*$")
SENTENCE_END = regex.compile(r"[.!?]\s+|\n")
BROADCAST_TEXTS = 100_000  # a catalogue up to this size is sent to all executors
BETWEEN_WORDS = regex.compile(r"[^\p{L}\p{N}]+")

# Starts of words that mean the same in a licence: variant, common form.
SPELLINGS = (
    ("licence", "license"), ("sublicence", "sublicense"), ("organisation", "organization"), ("authoris", "authoriz"),
    ("merchantibility", "merchantability"), ("noninfringement", "non infringement"), ("copyright owner", "copyright holder"),
    ("v2", "version 2"), ("v3", "version 3"), ("https", "http"),
)

# Full standard texts, each in a file named by its identifier, with its title as the first paragraph.
FULL_TEXTS = Path(__file__).parent / "license_texts"
# Other titles in use, beside none at all.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("The BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("The BSD 3-Clause License", "New BSD License", "Modified BSD License"),
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"  # advice on using the licence follows, which many copies leave out
ADDRESS = regex.compile(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301")
OLD_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307"

# Short licence texts and the notices that stand for a licence: identifier, text.
KNOWN_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this "
     "permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
     "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR "
     "A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES "
     "OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
     "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND "
     "THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND "
     "FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
     "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, "
     "ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def canonical(text: str | None) -> list[str]:
    """The sentences of a text: lower-case words in common spellings with single spaces.

    A sentence ends at a line break, or at a full stop, question or
    exclamation mark with white space behind.  Copyright lines are left out.
    Null counts as empty.
    """
    text = (text or "").lower()
    if "copyright" in text or "©" in text or "(c)" in text:
        text = OWNER.sub("", text)
    words = (BETWEEN_WORDS.sub(" ", s).strip() for s in SENTENCE_END.split(text))
    marked = "\n".join(f" {s}" for s in words if s)
    for variant, common in SPELLINGS:
        marked = marked.replace(f" {variant}", f" {common}")
    return [s[1:] for s in marked.split("\n")] if marked else []


def with_digests(texts: DataFrame, keep, text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with ``text_digest``, and ``digests`` of the text and of each of its sentences.

    Digests are SHA-256 of the canonical form.  The text's own comes first; a
    text without words has none.
    """
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()

    def compute(values):
        forms = [canonical(t) for t in values]
        whole = [digest(" ".join(f)) if f else None for f in forms]
        return None, [whole, [[w, *map(digest, f)] if w else [] for w, f in zip(whole, forms)]]

    fields = [T.StructField("text_digest", T.StringType()), T.StructField("digests", T.ArrayType(T.StringType()))]
    return map_texts(texts, keep, fields, lambda: compute, text_col)


def usual_forms(license_id: str, title: str, body: str) -> set[str]:
    """A licence text as it is copied: under each of its titles or none, with or without what is not part of the terms."""
    bodies = {body}
    if END_OF_TERMS in body:
        terms = body[:body.index(END_OF_TERMS)]
        bodies |= {terms, terms + END_OF_TERMS}
    if license_id.startswith("BSD"):
        bodies |= {regex.sub(r"(?m)^\d\. ", "* ", body)}
        bodies |= {f"All rights reserved.\n{b}" for b in bodies}
    bodies |= {ADDRESS.sub(OLD_ADDRESS, b) for b in bodies}
    return {f"{t}\n\n{b}" for t in ("", title, *TITLES.get(license_id, ())) for b in bodies}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in catalogue: ``license_id`` and ``text``."""
    texts = {(name, form) for name, text in KNOWN_TEXTS for form in (usual_forms(name, "", text) if text.startswith("Permission") else [text])}
    for file in FULL_TEXTS.glob("*.txt"):
        title, body = file.read_text(encoding="utf-8").strip().split("\n\n", 1)
        texts |= {(file.stem, form) for form in usual_forms(file.stem, title, body)}
    return spark.createDataFrame(sorted(texts), "license_id string, text string")


def license_notices(docs: DataFrame, catalogue: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its digest, the licence that it is, and the licences that its sentences name.

    ``catalogue`` has ``license_id`` and ``text``; of its texts with one form
    the first identifier stays.  ``license_id`` is set when the whole document
    is a known text in canonical form.  ``notices`` lists the licences that a
    sentence of it states, each once, sorted; it is empty for most documents.
    Null and empty texts match nothing.  Rows that repeat both an id and a
    text give one row.
    """
    known = (with_digests(catalogue, ["license_id"]).where("text_digest is not null")
             .groupBy(F.col("text_digest").alias("key")).agg(F.min("license_id").alias("license_id")))
    if catalogue.count() <= BROADCAST_TEXTS:
        known = F.broadcast(known)
    found = with_digests(docs, [id_col], text_col).select(F.col(id_col).alias("id"), "text_digest", F.explode_outer("digests").alias("key"))
    whole = F.col("key").eqNullSafe(F.col("text_digest"))
    return (found.join(known, "key", "left").where(whole | F.col("license_id").isNotNull()).groupBy(F.col("id").alias(id_col), "text_digest")
            .agg(F.max(F.when(whole, F.col("license_id"))).alias("license_id"), F.array_sort(F.collect_set("license_id")).alias("notices")))
