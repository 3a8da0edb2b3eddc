-- requires: winner_leaderboard, current_comparison
SELECT l.state, l.rank, l.mape AS best_mape,
       max(c.mape) FILTER (WHERE c.model = 'SARIMA') AS sarima_mape,
       max(c.mape) FILTER (WHERE c.model = 'Prophet') AS prophet_mape,
       max(c.mape) FILTER (WHERE c.model = 'XGBoost') AS xgboost_mape,
       max(c.mape) FILTER (WHERE c.model = 'LSTM') AS lstm_mape
FROM winner_leaderboard l LEFT JOIN current_comparison c ON l.state = c.state
WHERE l.rank <= 20
GROUP BY l.state, l.rank, l.mape
