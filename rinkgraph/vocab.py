"""Namespaces and the graph vocabulary.

The resource and ontology namespaces are parameters (``Vocabulary``); the
defaults keep node and property IRIs identical to the ones existing graphs of
this domain already use, so exported files and saved queries stay valid.
"""

from __future__ import annotations

from dataclasses import dataclass

# Standard W3C / community namespaces.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
FOAF = "http://xmlns.com/foaf/0.1/"
SCHEMA = "http://schema.org/"
SKOS = "http://www.w3.org/2004/02/skos/core#"

RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"
OWL_CLASS = OWL + "Class"
OWL_SAME_AS = OWL + "sameAs"
FOAF_NAME = FOAF + "name"
SCHEMA_URL = SCHEMA + "url"
SCHEMA_IMAGE = SCHEMA + "image"
SCHEMA_ABOUT = SCHEMA + "about"
SCHEMA_IS_PART_OF = SCHEMA + "isPartOf"
SCHEMA_NAME = SCHEMA + "name"
SKOS_ALT_LABEL = SKOS + "altLabel"

XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DATE = XSD + "date"

# The five classes of the career graph, in declaration order.
CLASSES = ("Player", "Team", "League", "Season", "CareerStats")

# Default node and property namespaces of the career graph.
DEFAULT_RESOURCE_NS = "http://hockey-kg.org/resource/"
DEFAULT_ONTOLOGY_NS = "http://hockey-kg.org/ontology#"

# Measures of a career-stat node: (input column, ontology property, xsd type).
STAT_MEASURES = (
    ("gp", "gamesPlayed", XSD_INTEGER),
    ("g", "goals", XSD_INTEGER),
    ("a", "assists", XSD_INTEGER),
    ("p", "points", XSD_INTEGER),
    ("pim", "penaltyMinutes", XSD_INTEGER),
    ("plus_minus", "plusMinus", XSD_INTEGER),
    ("ppg", "pointsPerGame", XSD_DECIMAL),
)


@dataclass(frozen=True)
class Vocabulary:
    """Resource (node) and ontology (class/property) namespaces of one graph."""

    res: str = DEFAULT_RESOURCE_NS
    ont: str = DEFAULT_ONTOLOGY_NS

    def o(self, local: str) -> str:
        """Full IRI of an ontology class or property."""
        return self.ont + local

    def r(self, local: str) -> str:
        """Full IRI of a resource node."""
        return self.res + local


DEFAULT_VOCAB = Vocabulary()


@dataclass(frozen=True)
class KnowledgeBaseVocabulary:
    """Property and item IRIs of the external knowledge base.

    ``human`` and ``sport`` select the player items (instance-of human, sport
    ice hockey); ``site`` is the encyclopedia whose pages give the article link.
    """

    entity: str = "http://kb.example.org/entity/"
    direct: str = "http://kb.example.org/prop/direct/"
    claim: str = "http://kb.example.org/prop/"
    statement: str = "http://kb.example.org/prop/statement/"
    qualifier: str = "http://kb.example.org/prop/qualifier/"
    human: str = "Q5"
    sport: str = "Q41466"
    site: str = "https://en.encyclopedia.example.org/"

    def wdt(self, prop: str) -> str:
        return self.direct + prop

    def wd(self, item: str) -> str:
        return self.entity + item

    def p(self, prop: str) -> str:
        return self.claim + prop

    def ps(self, prop: str) -> str:
        return self.statement + prop

    def pq(self, prop: str) -> str:
        return self.qualifier + prop


DEFAULT_KB = KnowledgeBaseVocabulary()
