"""Revenue over time and by category: matrix, trend, forecast, margins."""
