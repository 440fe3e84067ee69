"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization."""

from tremorlake.session import register_module_by_value

register_module_by_value(__name__)
