"""DataFrame-to-DataFrame operators over the transaction layers."""
