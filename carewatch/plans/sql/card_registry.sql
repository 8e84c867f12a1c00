-- needs: cards
SELECT line_id, card_id, card_class FROM cards
