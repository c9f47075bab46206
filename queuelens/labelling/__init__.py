"""Ticket labelling with a paid external language model: request batching, model clients, runner and label store."""
