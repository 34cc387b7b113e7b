"""Models for message shape clustering, import volume forecasting and refusal prediction."""
