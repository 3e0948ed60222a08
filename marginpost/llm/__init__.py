"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result.
- Operators that add columns overwrite input columns with the same names and keep all others.
  Filters return the input columns unchanged. Other operators read only the columns they specify.

Each operator documents how it handles null ids, ties and duplicate rows. No code outside this
package depends on it.
"""

from marginpost.scale.parallel import register_module_by_value

register_module_by_value(__name__)
