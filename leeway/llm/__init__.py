"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

The rest of Leeway does not depend on this package.
"""
