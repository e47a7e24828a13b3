"""Helpers for building IP-XACT documents from shorthand XML."""

import re

from regatlas.functions.markup import NAMESPACE, XSI_NAMESPACE


def make_document_xml(body: str) -> str:
    """Build a document from shorthand XML that omits namespace prefixes and closes leaf elements with `</>`."""
    body = re.sub(r"<(\w+)>([^<]*)</>", r"<\1>\2</\1>", body)
    declarations = f'xmlns:ipxact="{NAMESPACE}" xmlns:xsi="{XSI_NAMESPACE}" xsi:schemaLocation="{NAMESPACE} index.xsd"'
    return re.sub(
        "(</?)", r"\1ipxact:", f"<component {declarations}>{body}</component>"
    )


def component(blocks: str) -> str:
    vlnv = "<vendor>example.com</><library>ip</><name>soc</><version>1.0</>"
    return make_document_xml(
        f"{vlnv}<memoryMaps><memoryMap><name>soc</>{blocks}</memoryMap></memoryMaps>"
    )
