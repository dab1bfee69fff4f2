"""Deployment settings used when a job is run without explicit parameters.

The share root is the folder of the file share that the web server publishes
under ``BASE_URL``; links are made by swapping one for the other.
"""

# File-share folder that holds the indexed scans.
SHARE_ROOT = "\\\\files.example\\Scanned Surveys\\"
# Web address that serves the same folder.
BASE_URL = "https://maps.example/surveys/"
# Publishing places per survey.
LINKS_PER_SURVEY = 10
# Lower-cased, forward-slash share root that the link audit strips from normalised links.
AUDIT_PREFIX = "//files.example/scanned surveys/"
# Folder of the PDF mirror, relative to the mirror's parent.
PDF_TARGET = "pdf"
# Pattern of a document name at the start of a scan's file name.
DOCUMENT_NAME_PATTERN = r"^(CS [0-9]+)"
