"""Edge-type vocabulary and table schemas of a biomedical knowledge graph.

An edge type (metaedge) is written as source kind letter, verb letter(s) and target
kind letter, e.g. ``CtD`` = Compound treats Disease. Codes are matched exactly:
``ctd`` or ``CtD `` are different, unused codes.
"""

from __future__ import annotations

# Compound-gene codes: binds, upregulates, downregulates.
GENE_LINK_CODES = ("CbG", "CuG", "CdG")
# Compound-disease codes: treats, palliates.
DRUG_LINK_CODES = ("CtD", "CpD")
# Disease profile arrays; the first two point at the disease, the last two away from it.
PROFILE_CODES = ("CtD", "CpD", "DaG", "DlA")
PROFILE_INCOMING = ("CtD", "CpD")
PROFILE_OUTGOING = ("DaG", "DlA")
# Codes loaded into the verb-typed property graph.
PROPERTY_GRAPH_CODES = ("CdG", "CuG", "CtD", "DlA", "AuG", "AdG")
# Verb of a code, by its second character.
VERBS = {"u": "upregulates", "d": "downregulates", "t": "treats", "l": "localizes"}
# Node kind named by a code's first or last letter.
KIND_LETTERS = {"C": "Compound", "G": "Gene", "D": "Disease", "A": "Anatomy"}
# Codes whose endpoint kinds are checked against their letters.
CHECKED_CODES = ("CbG", "CuG", "CdG", "CtD", "CpD", "DaG", "DuG", "DdG", "DlA", "AuG", "AdG")
# Repurposing: an anatomy code and the compound code regulating the same gene the opposite way.
OPPOSITE_REGULATION = {"AdG": "CuG", "AuG": "CdG"}

NODE_SCHEMA = "id STRING, name STRING, kind STRING"
EDGE_SCHEMA = "source STRING, metaedge STRING, target STRING"
LINE_SCHEMA = "file STRING, line_no BIGINT, line STRING"
PROFILE_COLUMNS = ("id", "name") + PROFILE_CODES
