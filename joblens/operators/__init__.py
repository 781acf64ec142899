"""Generic relational operators, independent of the audit table schemas."""
