"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, packing and scoring.

Every operator takes a DataFrame of documents and the names of its id and text
columns. Words are runs of anything but the ASCII white space ``\\x20`` and
``\\x09``-``\\x0D``.
"""

import sys

from carelens.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
