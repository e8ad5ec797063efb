"""DataFrame operators over the circulation database mapping."""
