"""The platform's tables and reports, composed from the operators."""
