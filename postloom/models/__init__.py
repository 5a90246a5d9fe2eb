"""The category classifier and the topic models: fitting, tuning, saving and scoring."""
